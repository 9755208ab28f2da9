"""Anomaly reports: trends, episodes, surrounding readings, fleet-wide incidents and log reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from fenceline.functions.measures import finite, is_finite
from fenceline.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    window_index,
    window_start_time,
)
from fenceline.operators.ordered import OrderedGroups, add_global_row_number
from fenceline.operators.ranges import QUANTILE
from fenceline.operators.reshape import drop_null_sent_time
from fenceline.operators.runs import assign_run_ids, run_aggregates
from fenceline.operators.scoring import is_anomaly, score
from fenceline.operators.skew import lookup
from fenceline.operators.surroundings import sum_before_and_after
from fenceline.sources.workspace import materialize

_READING_KEYS = ["machine_id", "sent_time"]


def hourly_trend(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per hour and method, with a breakdown by measure and the hour-over-hour change."""
    temp_flag = col("temp_anomaly").eqNullSafe(True)
    hum_flag = col("hum_anomaly").eqNullSafe(True)
    hourly = (
        drop_null_sent_time(anomalies)
        .filter(col("method").isNotNull())
        .groupBy(floor_time("sent_time", HOUR).alias("hour_start"), "method")
        .agg(
            count("*").alias("anomalies"),
            count_if(temp_flag & ~hum_flag).alias("temp_only"),
            count_if(hum_flag & ~temp_flag).alias("hum_only"),
            count_if(temp_flag & hum_flag).alias("both_measures"),
            count_distinct("machine_id").alias("machines"),
        )
    )
    prev_hour = (
        Window.partitionBy("method")
        .orderBy(window_index("hour_start", HOUR))
        .rangeBetween(-1, -1)
    )
    return hourly.withColumn(
        "change",
        col("anomalies") - coalesce(F.sum("anomalies").over(prev_hour), lit(0)),
    )


def rank_machines_by_anomaly_rate(
    readings: DataFrame, anomalies: DataFrame, top_n: int = 10, min_readings: int = 20
) -> DataFrame:
    """Return each day's `top_n` machines by the fraction of their readings that appear in the anomaly log."""
    anomaly_keys = (
        anomalies.select(*_READING_KEYS).distinct().withColumn("logged", lit(True))
    )
    daily_counts = (
        _count_readings_per_key(readings)
        .join(anomaly_keys, _READING_KEYS, "left")
        .groupBy(col("sent_time").cast("date").alias("sent_date"), "machine_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(when(col("logged"), col("readings"))).alias("flagged"),
        )
    )
    # Spark pushes the rank limit down to each task, before the shuffle.
    rank_window = Window.partitionBy("sent_date").orderBy(
        desc("flagged_share"), "machine_id"
    )
    return (
        daily_counts.filter((col("readings") >= min_readings) & (col("flagged") > 0))
        .withColumn("flagged_share", col("flagged") / col("readings"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "sent_date", "place", "machine_id", "readings", "flagged", "flagged_share"
        )
    )


def find_anomaly_episodes(
    readings: DataFrame, ranges: DataFrame, method: str = QUANTILE
) -> DataFrame:
    """Find runs of consecutive anomalous readings per machine, with the timestamp of the next normal reading."""
    scored = score(drop_null_sent_time(readings), ranges, methods=(method,))
    anomaly_flags = scored.select(
        "machine_id", "sent_time", "id", is_anomaly().alias("anomalous")
    )
    runs = assign_run_ids(
        OrderedGroups.of(
            drop_null_sent_time(readings), ["machine_id"], ["sent_time", "id"]
        ).over(anomaly_flags),
        ["anomalous", "sent_time"],
        breaks=lambda previous, current: previous["anomalous"] != current["anomalous"],
        keep=col("anomalous"),
    )
    return (
        runs.groupBy("machine_id", "run")
        .agg(
            *run_aggregates(),
            F.max(when(col("closes"), col("next.sent_time"))).alias("recovered_at"),
        )
        .select(
            "first_id",
            "machine_id",
            "started_at",
            "ended_at",
            "readings",
            "recovered_at",
        )
    )


def context(
    anomalies: DataFrame, readings: DataFrame, window: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute the count and means of the machine's readings in the `window` before and after each anomaly."""
    sum_exprs = {"readings": lit(1)}
    for name, measure in (("temp", "temperature"), ("hum", "humidity")):
        sum_exprs |= {
            name: finite(measure),
            f"{name}_count": is_finite(measure).cast("int"),
        }
    means = (
        try_divide(f"{name}_{side}", f"{name}_count_{side}").alias(f"{name}_{side}")
        for name in ("temp", "hum")
        for side in ("before", "after")
    )
    return sum_before_and_after(anomalies, readings, window, sum_exprs).select(
        "id", "readings_before", "readings_after", *means
    )


def find_fleet_incidents(
    readings: DataFrame,
    anomalies: DataFrame,
    window_size: timedelta = 15 * MINUTE,
    min_machines: int = 3,
    min_fraction: float = 0.2,
) -> DataFrame:
    """Find runs of consecutive windows where the count and fraction of anomalous active machines meet the thresholds."""
    window_id = window_index("sent_time", window_size).alias("slot")
    reading_events = drop_null_sent_time(readings).select(
        "machine_id", window_id, lit(False).alias("logged")
    )
    anomaly_events = drop_null_sent_time(anomalies).select(
        "machine_id", window_id, lit(True).alias("logged")
    )
    active_machines = materialize(
        reading_events.union(anomaly_events)
        .groupBy("slot", "machine_id")
        .agg(
            bool_and("logged").alias("only_logged"), bool_or("logged").alias("affected")
        )
        .filter(~col("only_logged"))
    )
    windows = active_machines.groupBy("slot").agg(
        count_if("affected").alias("hit"), count("*").alias("reporting")
    )
    qualifying = windows.filter(
        (col("hit") >= min_machines) & (col("hit") / col("reporting") >= min_fraction)
    )
    # Gaps and islands: window index minus row number is constant across consecutive windows.
    numbered = add_global_row_number(qualifying, ["slot"])
    periods = materialize(
        numbered.select("slot", "hit", (col("slot") - col("position")).alias("period"))
    )
    return (
        lookup(
            active_machines.filter("affected"), periods, ["slot"], row_id="machine_id"
        )
        .groupBy("period")
        .agg(
            window_start_time(F.min("slot"), window_size).alias("started_at"),
            window_start_time(F.max("slot") + 1, window_size).alias("ended_at"),
            F.max("hit").alias("peak_machines"),
            count_distinct("machine_id").alias("machines"),
        )
        .drop("period")
    )


def find_log_discrepancies(anomalies: DataFrame, readings: DataFrame) -> DataFrame:
    """Find (machine_id, sent_time, method) keys with more anomaly log entries than matching readings."""
    log_counts = anomalies.groupBy(*_READING_KEYS, "method").agg(
        F.min("id").alias("first_id"), count("*").alias("log_rows")
    )
    discrepancy_type = when(col("readings") == 0, "no_reading").otherwise("repeated")
    return (
        log_counts.join(_count_readings_per_key(readings), _READING_KEYS, "left")
        .fillna({"readings": 0})
        .filter(col("log_rows") > col("readings"))
        .select(
            "first_id",
            *_READING_KEYS,
            "method",
            "log_rows",
            "readings",
            discrepancy_type.alias("problem"),
        )
    )


def _count_readings_per_key(readings: DataFrame) -> DataFrame:
    return (
        drop_null_sent_time(readings)
        .groupBy(*_READING_KEYS)
        .agg(count("*").alias("readings"))
    )
