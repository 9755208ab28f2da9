"""Reports on readings: deduplication, aggregation, resampling and detection of faults that range checks miss."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fenceline.functions.measures import (
    MEASURE_NAMES,
    both_measures_finite,
    finite,
    is_finite,
)
from fenceline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    duration_micros,
    seconds_between,
    window_start_time,
    time_lit,
    to_micros,
)
from fenceline.operators.ordered import OrderedGroups
from fenceline.operators.percentiles import (
    OVERVIEW_ACCURACY,
    approximate_percentiles,
    rank_of,
)
from fenceline.operators.ranges import QUANTILE
from fenceline.operators.reshape import (
    explode_time_grid,
    unpivot_finite_values,
    drop_null_sent_time,
)
from fenceline.operators.runs import assign_run_ids, run_aggregates
from fenceline.operators.skew import lookup
from fenceline.operators.smoothing import smooth_exponentially
from fenceline.schemas import READINGS

# Each grain must be an integer multiple of the first.
GRAINS = {"5min": 5 * MINUTE, "hour": HOUR, "day": DAY}

_ROLLUP_MEASURES = {"temp": "temperature", "humidity": "humidity"}
_SMOOTHING_TOLERANCE = 1e-6

# A HyperLogLog sketch with 2 ** 14 registers counts distinct machines with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def drop_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by machine and time, keeping the lowest id and counting `copies`. Keep all rows with a null time."""
    null_time_key = when(col("sent_time").isNull(), col("id"))
    first_values = (min_by(name, "id").alias(name) for name in ("id", *MEASURE_NAMES))
    deduped = readings.groupBy("machine_id", "sent_time", null_time_key).agg(
        *first_values, count("*").alias("copies")
    )
    return deduped.select(*READINGS.names, "copies")


def find_outages(
    readings: DataFrame, min_gap: timedelta = 5 * MINUTE, factor: int = 5
) -> DataFrame:
    """Find gaps between a machine's readings that exceed both `min_gap` and `factor` times its median interval."""
    timestamps = OrderedGroups.of(
        drop_null_sent_time(readings), ["machine_id"], ["sent_time"]
    ).merge_ties()
    gaps = (
        timestamps.with_previous("sent_time")
        .filter(col("previous").isNotNull())
        .select(
            "machine_id",
            col("previous.sent_time").alias("gap_start"),
            col("sent_time").alias("gap_end"),
        )
        .withColumn("gap", to_micros("gap_end") - to_micros("gap_start"))
    )
    gap = col("gap")
    is_median = col("position") == rank_of(0.5, col("gaps"))
    is_long = gap > duration_micros(min_gap)
    # The data's time span bounds the number of long gaps, so this window partition stays small even for a hot key.
    median_gap = F.max(when(is_median, gap)).over(Window.partitionBy("machine_id"))
    return (
        timestamps.regrouped(gaps, ["gap", "gap_start"])
        .numbered(size="gaps")
        .filter(is_long | is_median)
        .withColumn("usual", median_gap)
        .filter(is_long & (gap > col("usual") * factor))
        .withColumns({"gap_seconds": gap / 1e6, "usual_seconds": col("usual") / 1e6})
        .select("machine_id", "gap_start", "gap_end", "gap_seconds", "usual_seconds")
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 5, min_span: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reported the same value."""
    values = unpivot_finite_values(
        drop_null_sent_time(readings), "machine_id", "sent_time", "id"
    )
    is_single_row_run = col("opens") & col("closes")
    runs = assign_run_ids(
        OrderedGroups.of(values, ["machine_id", "measure"], ["sent_time", "id"]),
        ["value"],
        breaks=lambda previous, current: previous["value"] != current["value"],
        keep=~is_single_row_run,
    )
    return (
        runs.groupBy("machine_id", "measure", "run")
        .agg(*run_aggregates(), F.max(when(col("opens"), col("value"))).alias("value"))
        .filter(
            (col("readings") >= min_readings)
            & (col("ended_at") - col("started_at") >= min_span)
        )
        .select(
            "first_id",
            "measure",
            "machine_id",
            "value",
            "started_at",
            "ended_at",
            "readings",
        )
    )


def summarise_late_arrivals(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Count out-of-order readings per machine and report the maximum lateness in seconds. Ids define arrival order."""
    arrivals = readings.filter(col("sent_time") <= time_lit(as_of)).select(
        "machine_id", "id", "sent_time"
    )
    lateness = col("behind")
    return (
        OrderedGroups.of(arrivals, ["machine_id"], ["id"])
        .running_max("newest", col("sent_time"))
        .withColumn("behind", seconds_between("sent_time", "newest"))
        .groupBy("machine_id")
        .agg(
            count("*").alias("readings"),
            count_if(lateness > 0).alias("late"),
            count_if(lateness > 5 * MINUTE.total_seconds()).alias("over_5_minutes"),
            count_if(lateness > DAY.total_seconds()).alias("over_1_day"),
            F.max(lateness).alias("max_lateness"),
        )
    )


def roll_up(readings: DataFrame) -> DataFrame:
    """Compute count, min, mean and max per machine at each of the `GRAINS`. Coarser grains roll up from the finest."""
    partial_aggs = [count("*").alias("readings")]
    final_aggs = [F.sum("readings").alias("readings")]
    for name, measure in _ROLLUP_MEASURES.items():
        partial_aggs += [
            f(finite(measure)).alias(f"{f.__name__}_{name}")
            for f in (F.min, F.max, F.sum, count)
        ]
        final_aggs += [
            F.min(f"min_{name}").alias(f"min_{name}"),
            try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                f"mean_{name}"
            ),
            F.max(f"max_{name}").alias(f"max_{name}"),
        ]
    windows = (
        struct(
            lit(grain).alias("grain"),
            floor_time("start", duration).alias("window_start"),
        )
        for grain, duration in GRAINS.items()
    )
    return (
        drop_null_sent_time(readings)
        .groupBy(
            "machine_id", floor_time("sent_time", min(GRAINS.values())).alias("start")
        )
        .agg(*partial_aggs)
        .select("*", inline(array(*windows)))
        .groupBy("grain", "machine_id", "window_start")
        .agg(*final_aggs)
    )


def resample(
    readings: DataFrame, step: timedelta = 5 * MINUTE, max_gap: timedelta = HOUR
) -> DataFrame:
    """Resample both measures to multiples of `step`, interpolating linearly across gaps of at most `max_gap`."""
    valid = (
        drop_null_sent_time(readings)
        .filter(both_measures_finite())
        .withColumn("at", to_micros("sent_time"))
    )
    first_values = (min_by(name, "id").alias(name) for name in MEASURE_NAMES)
    spans = (
        OrderedGroups.of(valid, ["machine_id"], ["at"])
        .merge_ties(*first_values)
        .with_next("at", *MEASURE_NAMES)
    )
    start, end = col("at"), col("next.at")
    elapsed = col("tick") * duration_micros(step) - start

    def interpolate(name: str) -> Column:
        interpolated = col(name) + (col("next")[name] - col(name)) * (
            elapsed / (end - start)
        )
        return when(elapsed > 0, interpolated).otherwise(col(name)).alias(name)

    grid_end = when(end - start <= duration_micros(max_gap), end).otherwise(start + 1)
    return explode_time_grid(spans, start, grid_end, step).select(
        "machine_id",
        window_start_time("tick", step).alias("grid_time"),
        *map(interpolate, MEASURE_NAMES),
        (elapsed > 0).alias("interpolated"),
    )


def check_smoothed_temperature(
    readings: DataFrame, ranges: DataFrame, weight: float = 0.1, method: str = QUANTILE
) -> DataFrame:
    """Return each reading's smoothed temperature and an out-of-range flag, which is null without a usable range."""
    valid = (
        drop_null_sent_time(readings)
        .filter(is_finite("temperature"))
        .select("id", "machine_id", "sent_time", "temperature")
    )
    lower = col("min_temp")
    upper = col("max_temp")
    smoothed = col("smoothed")
    bounds = (
        ranges.filter(col("method") == method)
        .select("machine_id", lower, upper)
        .dropna()
    )
    groups = OrderedGroups.of(valid, ["machine_id"], ["sent_time", "id"])
    is_out_of_range = (smoothed < lower - _SMOOTHING_TOLERANCE) | (
        smoothed > upper + _SMOOTHING_TOLERANCE
    )
    with_ewma = smooth_exponentially(
        groups.over(lookup(valid, bounds, ["machine_id"], "left")),
        "temperature",
        weight,
    )
    return with_ewma.select(
        "id", "machine_id", smoothed, is_out_of_range.alias("out_of_range")
    )


def fleet_overview(readings: DataFrame) -> DataFrame:
    """Estimate hourly distinct machine counts and reading percentiles, with a percentile rank error below n / 1000."""
    percentile_aggs = []
    for name, measure in (("temp", "temperature"), ("hum", "humidity")):
        percentiles = approximate_percentiles(
            measure, (0.01, 0.5, 0.99), OVERVIEW_ACCURACY
        )
        percentile_aggs += [
            percentiles[i].alias(f"{name}_{label}")
            for i, label in enumerate(("p01", "p50", "p99"))
        ]
    # Hash the ids first because the HyperLogLog sketch ignores empty strings.
    machine_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("machine_id"), _DISTINCT_SKETCH_BITS)
    )
    by_hour = drop_null_sent_time(readings).groupBy(
        floor_time("sent_time", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        count("*").alias("readings"), machine_count.alias("machines"), *percentile_aggs
    )
