"""Reports on normal ranges: long-term baselines, daily drift and validity audits."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    inline,
    isnan,
    lag,
    lit,
    struct,
    when,
)

from fenceline.functions.measures import (
    HUMIDITY,
    MEASURE_NAMES,
    TEMPERATURE,
    Measure,
    iqr_bounds,
    finite,
)
from fenceline.functions.times import DAY, time_lit
from fenceline.operators.percentiles import (
    RANGE_ACCURACY,
    approximate_percentiles,
    exact_percentiles,
)
from fenceline.operators.ranges import (
    DEFAULT_RULES,
    METHODS,
    QUANTILE,
    RANGE_KEYS,
    RangeRules,
    sketch_fit,
    percentiles_to_ranges,
)
from fenceline.operators.reshape import dated
from fenceline.schemas import BOUNDS


def tail_ranges(readings: DataFrame, rules: RangeRules = DEFAULT_RULES) -> DataFrame:
    """Each machine's range between its tail percentiles, over all of its readings."""
    ranges = percentiles_to_ranges(sketch_fit(readings, rules), rules)
    return ranges.filter(col("method") == QUANTILE).select(
        "machine_id", "readings", *BOUNDS.names, "method"
    )


def quartile_fences(
    readings: DataFrame, rules: RangeRules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate quartiles and IQR fences per machine and measure over all readings."""

    def quartile_stats(measure: str) -> Column:
        quartiles = approximate_percentiles(measure, (0.25, 0.75), RANGE_ACCURACY)
        return struct(
            lit(measure).alias("measure"),
            count(finite(measure)).alias("value_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )

    lower, upper = iqr_bounds(col("q1"), col("q3"), rules.multiplier)
    stats = readings.groupBy("machine_id").agg(
        array(*map(quartile_stats, MEASURE_NAMES)).alias("measures")
    )
    return stats.select("machine_id", inline("measures")).withColumns(
        {"lower_fence": lower, "upper_fence": upper}
    )


def daily_drift(readings: DataFrame, rules: RangeRules = DEFAULT_RULES) -> DataFrame:
    """Each day's exact tail percentiles per machine and measure, and their change from the calendar day before."""
    tails = (rules.lower_tail, rules.upper_tail)
    daily = exact_percentiles(
        dated(readings), ["machine_id", "sent_date"], tails
    ).filter(col("value_count") > 0)
    date_window = Window.partitionBy("machine_id", "measure").orderBy("sent_date")
    is_consecutive = datediff("sent_date", lag("sent_date").over(date_window)) == 1
    current = col("percentiles")
    previous = col("before")
    return daily.withColumn(
        "before", when(is_consecutive, lag(current).over(date_window))
    ).select(
        "machine_id",
        "measure",
        "sent_date",
        current[0].alias("lower_bound"),
        current[1].alias("upper_bound"),
        (current[0] - previous[0]).alias("lower_change"),
        (current[1] - previous[1]).alias("upper_change"),
        ((current[0] > previous[1]) | (current[1] < previous[0])).alias("disjoint"),
    )


def audit_ranges(
    readings: DataFrame, ranges: DataFrame, as_of: datetime, max_age: timedelta = DAY
) -> DataFrame:
    """Report the range `status` for every known machine and method: missing, orphan, unusable, stale or ok."""
    machine_rows = readings.select("machine_id", "id", "sent_time").unionByName(
        ranges.select("machine_id"), allowMissingColumns=True
    )
    expected = (
        machine_rows.filter(col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(count("id").alias("readings"), F.max("sent_time").alias("last_sent"))
        .withColumn("method", explode(array(*map(lit, METHODS))))
    )
    status = (
        when(col("id").isNull(), "missing")
        .when(col("readings") == 0, "orphan")
        .when(~(_is_usable(TEMPERATURE) & _is_usable(HUMIDITY)), "unusable")
        .when(col("updated_at") >= time_lit(as_of - max_age), "ok")
        .otherwise("stale")
    )
    joined = expected.join(ranges, RANGE_KEYS, "left")
    return joined.select(
        *RANGE_KEYS, "readings", "last_sent", "updated_at", status.alias("status")
    )


def describe_changes(
    before: DataFrame, staged: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the range table `after` an upsert of `staged`, with a `change` column: inserted, updated or kept."""
    change = (
        when(col("existed").isNull(), "inserted")
        .when(col("staged"), "updated")
        .otherwise("kept")
    )
    return (
        after.join(before.select("id", lit(True).alias("existed")), "id", "left")
        .join(staged.select(*RANGE_KEYS, lit(True).alias("staged")), RANGE_KEYS, "left")
        .select(*after.columns, change.alias("change"))
    )


def _is_usable(measure: Measure) -> Column:
    lower = col(measure.lower)
    upper = col(measure.upper)
    return coalesce((lower <= upper) & ~isnan(upper), lit(False))
