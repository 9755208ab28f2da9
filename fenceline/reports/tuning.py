"""Detector evaluation and tuning: methods, scopes, IQR multipliers, lookbacks and cooldowns."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fenceline.functions.measures import (
    MEASURE_NAMES,
    MEASURES,
    iqr_bounds,
    finite,
    out_of_range,
)
from fenceline.functions.times import HOUR, SECOND, duration_micros
from fenceline.operators.alerts import ALERT_KEYS, filter_alertable
from fenceline.operators.cooldown import throttle
from fenceline.operators.percentiles import exact_percentiles
from fenceline.operators.ranges import IQR, QUANTILE
from fenceline.operators.reshape import dated, pivot_measures
from fenceline.operators.rolling import score_as_of
from fenceline.operators.scoring import is_anomaly, score, score_globally
from fenceline.operators.skew import lookup
from fenceline.schemas import BOUNDS
from fenceline.sources.workspace import materialize

MULTIPLIERS = (1.5, 3.0, 5.0, 10.0)
LOOKBACK_HOURS = (6, 24, 48)
COOLDOWN_SECONDS = (300, 900, 3600, 14400, 86400)


def compare_methods(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the readings flagged by both methods, only one or neither, for each machine that has both ranges."""

    def select_bounds(method: str) -> DataFrame:
        renamed = (col(name).alias(f"{method}_{name}") for name in BOUNDS.names)
        return ranges.filter(col("method") == method).select("machine_id", *renamed)

    def is_flagged_by(method: str) -> Column:
        temp_flag, humidity_flag = (
            out_of_range(
                col(m.name), col(f"{method}_{m.lower}"), col(f"{method}_{m.upper}")
            )
            for m in MEASURES
        )
        return (temp_flag | humidity_flag).alias(method)

    joined = lookup(
        readings,
        select_bounds(QUANTILE).join(select_bounds(IQR), "machine_id"),
        ["machine_id"],
    )
    quantile, iqr = col(QUANTILE), col(IQR)
    return (
        joined.select("machine_id", is_flagged_by(QUANTILE), is_flagged_by(IQR))
        .groupBy("machine_id")
        .agg(
            count_if(quantile & iqr).alias("both_methods"),
            count_if(quantile & ~iqr).alias("quantile_only"),
            count_if(~quantile & iqr).alias("iqr_only"),
            count_if(~quantile & ~iqr).alias("neither"),
            try_divide(count_if(quantile & iqr), count_if(quantile | iqr)).alias(
                "overlap"
            ),
        )
    )


def compare_scopes(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count how anomaly flags change per machine and method when the last inserted range is applied globally."""
    scored_per_machine = score(readings, ranges).withColumn("own", is_anomaly())
    machine_flag = col("own")
    global_flag = is_anomaly()
    return (
        score_globally(scored_per_machine, ranges)
        .groupBy("machine_id", "method")
        .agg(
            count("*").alias("readings"),
            count_if(global_flag & ~machine_flag).alias("false_alarms"),
            count_if(machine_flag & ~global_flag).alias("missed"),
            count_if(machine_flag & global_flag).alias("confirmed"),
        )
    )


def evaluate_against_labels(
    readings: DataFrame, ranges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each method's confusion matrix, precision and recall on the readings labelled by inspectors."""
    is_fault = col("is_fault")
    is_flagged = is_anomaly()
    valid_labels = labels.filter(is_fault.isNotNull()).withColumnRenamed(
        "reading_id", "id"
    )
    return (
        score(readings.join(valid_labels, "id"), ranges)
        .groupBy("method")
        .agg(
            count_if(is_flagged & is_fault).alias("hits"),
            count_if(is_flagged & ~is_fault).alias("false_alarms"),
            count_if(~is_flagged & is_fault).alias("misses"),
            count_if(~is_flagged & ~is_fault).alias("passes"),
            try_divide(count_if(is_flagged & is_fault), count_if(is_flagged)).alias(
                "precision"
            ),
            try_divide(count_if(is_flagged & is_fault), count_if(is_fault)).alias(
                "recall"
            ),
        )
    )


def sweep_multipliers(
    readings: DataFrame, multipliers: Sequence[float] = MULTIPLIERS
) -> DataFrame:
    """Count values outside their machine's IQR fences from the previous calendar day, per measure and multiplier."""

    def count_outliers(measure: str, multiplier: float) -> Column:
        in_range = finite(measure).between(
            *iqr_bounds(col(f"{measure}_q1"), col(f"{measure}_q3"), multiplier)
        )
        return struct(
            lit(measure).alias("measure"),
            lit(float(multiplier)).alias("multiplier"),
            count(in_range).alias("values"),
            count_if(~in_range).alias("outside"),
        )

    join_keys = ["machine_id", "sent_date"]
    percentiles = col("percentiles")
    daily_percentiles = exact_percentiles(dated(readings), join_keys, (0.25, 0.75))
    quartiles = pivot_measures(
        daily_percentiles, join_keys, {"{}_q1": percentiles[0], "{}_q3": percentiles[1]}
    )
    lagged_quartiles = materialize(
        quartiles.withColumn("sent_date", date_add("sent_date", 1))
    )
    counts = array(
        *(
            count_outliers(measure, multiplier)
            for measure in MEASURE_NAMES
            for multiplier in multipliers
        )
    )
    return (
        lookup(dated(readings), lagged_quartiles, join_keys)
        .groupBy("machine_id")
        .agg(counts.alias("outcomes"))
        .select(inline("outcomes"))
        .filter(col("values") > 0)
        .groupBy("measure", "multiplier")
        .agg(
            F.sum("values").alias("checked"),
            F.sum("outside").alias("flagged"),
            count_if(col("outside") > 0).alias("machines_flagged"),
        )
    )


def sweep_lookbacks(
    readings: DataFrame, hours: Sequence[int] = LOOKBACK_HOURS, step: timedelta = HOUR
) -> DataFrame:
    """Count the readings that each lookback and method would have flagged, with ranges refreshed every `step`."""
    lookback_hours = (
        F.round(col("width") * (step / HOUR)).cast("int").alias("lookback_hours")
    )
    return (
        score_as_of(readings, step, lookbacks=[num_hours * HOUR for num_hours in hours])
        .groupBy(lookback_hours, "method")
        .agg(
            count("*").alias("checked"),
            count_if(is_anomaly()).alias("flagged"),
            count_distinct(when(is_anomaly(), col("machine_id"))).alias(
                "machines_flagged"
            ),
        )
    )


def sweep_cooldowns(
    anomalies: DataFrame, seconds: Sequence[int] = COOLDOWN_SECONDS
) -> DataFrame:
    """Count the alerts that the anomaly log would have raised per cooldown and method, throttling by event time."""
    if min(seconds) <= 0:
        raise ValueError("Cooldowns must be positive.")
    keys = ["cooldown_seconds", *ALERT_KEYS]
    candidates = filter_alertable(anomalies, "sent_time").select(
        "id",
        *ALERT_KEYS,
        "sent_time",
        explode(array(*map(lit, seconds))).alias("cooldown_seconds"),
    )
    alerts = throttle(
        candidates,
        keys,
        "sent_time",
        col("cooldown_seconds").cast("long") * duration_micros(SECOND),
    )
    return (
        candidates.select(*keys, lit(False).alias("is_alert"))
        .union(alerts.select(*keys, lit(True)))
        .groupBy(*keys)
        .agg(
            count_if(~col("is_alert")).alias("logged"),
            count_if("is_alert").alias("raised"),
        )
        .groupBy("cooldown_seconds", "method")
        .agg(
            F.sum("logged").alias("anomalies"),
            F.sum("raised").alias("alerts"),
            F.max("raised").alias("most_per_machine"),
        )
    )
