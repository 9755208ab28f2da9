"""Exact percentiles over a sliding window, for every machine and refresh time.

A one-day window with a five-minute slide would duplicate each reading 288 times. Instead, each reading is shuffled
once, and all of a machine's windows are computed together from its time-ordered values. A hot machine is
range-partitioned by value into bands. Counts alone identify the band containing a target rank, and that band's task
looks up the value.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from fenceline.functions.measures import MEASURE_NAMES, finite, is_finite
from fenceline.functions.times import window_index, window_start_time
from fenceline.operators.ordered import SLICE
from fenceline.operators.percentiles import index_of, rank_of, split_hot_groups
from fenceline.operators.ranges import (
    DEFAULT_RULES,
    REFRESH_PERIOD,
    RangeRules,
    percentiles_to_ranges,
)
from fenceline.operators.reshape import drop_null_sent_time
from fenceline.operators.scoring import flag_measures
from fenceline.operators.skew import salted_join
from fenceline.schemas import DOUBLE, DOUBLES, INT, LONG, TEXT, schema
from fenceline.sources.workspace import materialize

_BAND_KEYS = ["machine_id", "measure", SLICE]


def rolling_ranges(
    readings: DataFrame,
    step: timedelta = REFRESH_PERIOD,
    rules: RangeRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit each machine's ranges at every `refresh_time` (a multiple of `step`) with a non-empty lookback window."""
    fits = _compute_rolling_percentiles(
        readings, step, [rules.lookback], rules.probabilities
    ).drop("width")
    return percentiles_to_ranges(
        fits.withColumn("slot", window_start_time("slot", step)).withColumnRenamed(
            "slot", "refresh_time"
        ),
        rules,
    )


def score_as_of(
    readings: DataFrame,
    step: timedelta = REFRESH_PERIOD,
    rules: RangeRules = DEFAULT_RULES,
    lookbacks: Sequence[timedelta] = (),
) -> DataFrame:
    """Score each reading against its machine's latest ranges refreshed at or before its `sent_time`.

    `lookbacks` overrides `rules.lookback`, and all are computed in one pass. A row's `width` is its lookback in steps.
    """
    # A reading always triggers a fit at the end of its own slot, so the preceding fit is the one in effect.
    # A machine has at most one fit per step, so this window partition stays small regardless of the reading count.
    effective_slot = (
        lead("slot").over(Window.partitionBy("machine_id", "width").orderBy("slot")) - 1
    )
    fits = _compute_rolling_percentiles(
        readings, step, lookbacks or [rules.lookback], rules.probabilities
    ).withColumns(
        {"refresh_time": window_start_time("slot", step), "slot": effective_slot}
    )
    with_slot = drop_null_sent_time(readings).withColumn(
        "slot", window_index("sent_time", step)
    )
    return flag_measures(
        salted_join(
            with_slot,
            percentiles_to_ranges(fits.drop("readings"), rules),
            ["machine_id", "slot"],
        )
    )


def _compute_rolling_percentiles(
    readings: DataFrame,
    step: timedelta,
    lookbacks: Sequence[timedelta],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute the reading count and percentiles of the preceding `width` slots, per machine, `width` and `slot`."""
    if any(lookback % step or lookback < step for lookback in lookbacks):
        raise ValueError(f"A lookback must be a whole number of steps of {step}.")
    widths = sorted({lookback // step for lookback in lookbacks})
    points = drop_null_sent_time(readings).select(
        "machine_id",
        "id",
        window_index("sent_time", step).alias("slot"),
        *MEASURE_NAMES,
    )
    small_groups, hot_groups = split_hot_groups(points, ["machine_id"])
    fits = _fit_by_machine(small_groups.drop("id"), widths, probabilities)
    return (
        fits
        if hot_groups is None
        else fits.unionByName(_fit_by_band(hot_groups, widths, probabilities))
    )


def _fit_by_machine(
    points: DataFrame, widths: Sequence[int], probabilities: Sequence[float]
) -> DataFrame:
    def fit_machine(group: pa.Table) -> pa.Table:
        group = group.sort_by("slot")
        slots = group["slot"].to_numpy()
        ends_by_width = [_window_ends(slots, width) for width in widths]
        ends, width = np.concatenate(ends_by_width), np.repeat(
            widths, [len(ends) for ends in ends_by_width]
        )
        starts, stops = _window_index_bounds(slots, ends, width)
        fits = {
            "machine_id": pa.repeat(group["machine_id"][0], len(ends)),
            "width": width,
            "slot": ends,
        }
        for name in MEASURE_NAMES:
            values = group[name].to_numpy()
            finite_mask = np.isfinite(values)
            fits[name] = _compute_range_percentiles(
                values[finite_mask],
                *_window_index_bounds(slots[finite_mask], ends, width),
                probabilities,
            )
        return pa.table(fits | {"readings": stops - starts})

    output_schema = schema(
        machine_id=TEXT,
        width=LONG,
        slot=LONG,
        readings=LONG,
        temperature=DOUBLES,
        humidity=DOUBLES,
    )
    return points.groupBy("machine_id").applyInArrow(fit_machine, output_schema)


def _fit_by_band(
    values: DataFrame, widths: Sequence[int], probabilities: Sequence[float]
) -> DataFrame:
    output_schema = schema(
        machine_id=TEXT, measure=TEXT, width=LONG, slot=LONG, which=INT, value=DOUBLE
    )
    query_cols = output_schema.names[:-1]

    def lookup_values(band: pa.Table, band_queries: pa.Table) -> pa.Table:
        band = band.sort_by("slot")
        bounds = _window_index_bounds(
            band["slot"].to_numpy(),
            band_queries["slot"].to_numpy(),
            band_queries["width"].to_numpy(),
        )
        percentile_values = range_nth_smallest(
            band["value"].to_numpy(), *bounds, band_queries["index"].to_numpy()
        )
        return band_queries.select(query_cols).append_column(
            "value", pa.array(percentile_values)
        )

    counts = values.groupBy(*_BAND_KEYS, "slot").agg(
        count("*").alias("rows"), count(finite("value")).alias("count")
    )
    counts = materialize(counts)
    rank_locations = materialize(
        _locate_ranks(
            _sum_window_counts(counts.filter("count > 0"), _BAND_KEYS, widths),
            probabilities,
        )
    )
    # Renaming assigns new expression IDs; without them, Spark treats the cogroup as an ambiguous self-join.
    queries = rank_locations.toDF(*rank_locations.columns)
    bands = values.filter(is_finite("value")).select(*_BAND_KEYS, "slot", "value")
    results = (
        bands.groupBy(*_BAND_KEYS)
        .cogroup(queries.groupBy(*_BAND_KEYS))
        .applyInArrow(lookup_values, output_schema)
    )

    def collect_percentiles(name: str) -> Column:
        value = when(col("measure") == name, col("value"))
        percentile_exprs = (
            F.max(when(col("which") == i, value)) for i in range(len(probabilities))
        )
        return array(*percentile_exprs).alias(name)

    per_slot = counts.filter(col("measure") == MEASURE_NAMES[0]).groupBy(
        "machine_id", "slot"
    )
    reading_counts = _sum_window_counts(
        per_slot.agg(F.sum("rows").alias("count")), ["machine_id"], widths
    )
    return (
        results.unionByName(reading_counts, allowMissingColumns=True)
        .groupBy("machine_id", "width", "slot")
        .agg(F.max("count").alias("readings"), *map(collect_percentiles, MEASURE_NAMES))
    )


def _sum_window_counts(
    slot_counts: DataFrame, keys: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Sum each key's `count` over the `width` slots preceding each `slot`, omitting empty windows."""
    entry_delta = struct((col("slot") + 1).alias("since"), col("count").alias("change"))
    exit_delta = struct(
        (col("slot") + 1 + col("width")).alias("since"), (-col("count")).alias("change")
    )
    per_width = slot_counts.withColumn(
        "width", explode(lit(widths).cast("array<long>"))
    )
    deltas = per_width.select(*keys, "width", inline(array(entry_delta, exit_delta)))
    window = Window.partitionBy(*keys, "width").orderBy("since")
    running_counts = deltas.withColumns(
        {"count": F.sum("change").over(window), "until": lead("since").over(window)}
    )
    intervals = running_counts.filter(
        (col("count") > 0) & (col("until") > col("since"))
    )
    return intervals.select(
        *keys,
        "width",
        explode(sequence("since", col("until") - 1)).alias("slot"),
        "count",
    )


def _locate_ranks(counts: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each window and percentile (`which`), find the band that contains it and its `index` within that band."""
    window = Window.partitionBy("machine_id", "measure", "width", "slot")
    cumulative = counts.withColumns(
        {
            "below": F.sum("count").over(window.orderBy(SLICE)) - col("count"),
            "total": F.sum("count").over(window),
        }
    )
    indexes = array(
        *(
            rank_of(probability, col("total")) - col("below") - 1
            for probability in probabilities
        )
    )
    candidates = cumulative.select(
        *_BAND_KEYS,
        "width",
        "slot",
        "count",
        posexplode(indexes).alias("which", "index"),
    )
    return candidates.filter(col("index").between(0, col("count") - 1)).drop("count")


def _window_ends(slots: np.ndarray, width: int) -> np.ndarray:
    """Return the exclusive end slot of every window of length `width` that contains at least one of `slots`."""
    unique_slots = np.unique(slots)
    lengths = np.minimum(np.diff(unique_slots, append=unique_slots[-1] + width), width)
    return np.repeat(
        unique_slots + 1 - (np.cumsum(lengths) - lengths), lengths
    ) + np.arange(lengths.sum())


def _window_index_bounds(
    slots: np.ndarray, ends: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(slots, ends - widths), np.searchsorted(slots, ends)


def _compute_range_percentiles(
    values: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    probabilities: Sequence[float],
) -> pa.ListArray:
    """Return the percentiles of each subarray `values[start:stop]`, or null if it is empty."""
    nonempty = stops > starts
    starts, stops = starts[nonempty, None], stops[nonempty, None]
    indexes = np.hstack(
        [index_of(probability, stops - starts) for probability in probabilities]
    )
    offsets = np.concatenate(([0], np.cumsum(nonempty))) * len(probabilities)
    percentile_values = range_nth_smallest(values, starts, stops, indexes).ravel()
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), percentile_values, mask=pa.array(~nonempty)
    )


def range_nth_smallest(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, indexes: np.ndarray
) -> np.ndarray:
    """Compute `sorted(values[start:stop])[index]` for a batch of queries in O((values + queries) * log(values)).

    This is the range quantile query on a wavelet tree (Gagie, Puglisi and Turpin, 2009). The values' ranks are
    partitioned one bit at a time, and each query descends into the half that contains its result.
    """
    order = np.argsort(values)
    ranks = np.argsort(order)
    for bit in reversed(range(len(values).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_prefix_sum = np.concatenate(([0], np.cumsum(is_low)))
        low_starts = low_prefix_sum[starts]
        low_stops = low_prefix_sum[stops]
        in_low_half = indexes < low_stops - low_starts
        indexes = np.where(in_low_half, indexes, indexes - (low_stops - low_starts))
        starts = np.where(
            in_low_half, low_starts, low_prefix_sum[-1] + starts - low_starts
        )
        stops = np.where(in_low_half, low_stops, low_prefix_sum[-1] + stops - low_stops)
        ranks = np.concatenate((ranks[is_low], ranks[~is_low]))
    return values[order[ranks[starts]]]
