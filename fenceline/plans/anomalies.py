"""Alerting and analysis queries over the anomaly log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fenceline.jobs.outbox import append_new_alerts
from fenceline.operators import alerts
from fenceline.plans.defaults import AS_OF
from fenceline.reports import anomalies, tuning
from fenceline.sources.dataset import read_anomalies, read_ranges, read_readings
from fenceline.sources.store import outbox_table
from fenceline.sources.workspace import create_workspace, write_table


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to one per hour of event time for each machine and method, counting suppressed anomalies."""
    return alerts.count_suppressed(read_anomalies(spark, data_dir), clock="sent_time")


def render_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rendered alert message to an outbox for each anomaly not suppressed by the cooldown."""
    outbox = outbox_table(create_workspace(spark, "alert_outbox"))
    append_new_alerts(outbox, read_anomalies(spark, data_dir))
    return outbox.read().select("id", "alert_key", "subject", "body")


def alert_state_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the cooldown state that a consumer starting at `as_of` needs to avoid duplicate alerts."""
    return write_table(
        alerts.rebuild_cooldown_state(read_anomalies(spark, data_dir), as_of),
        "last_alerts",
    )


def cooldown_sweep(
    spark: SparkSession, data_dir: str, seconds: Sequence[int] = tuning.COOLDOWN_SECONDS
) -> DataFrame:
    """Compare alert counts across cooldown durations."""
    return tuning.sweep_cooldowns(read_anomalies(spark, data_dir), seconds)


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per hour and method."""
    return anomalies.hourly_trend(read_anomalies(spark, data_dir))


def top_anomalous_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines by anomaly rate for each day."""
    return anomalies.rank_machines_by_anomaly_rate(
        read_readings(spark, data_dir), read_anomalies(spark, data_dir)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-range readings into episodes, with start time, length and recovery time."""
    return anomalies.find_anomaly_episodes(
        read_readings(spark, data_dir), read_ranges(spark, data_dir)
    )


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 30 minutes before and after each anomaly to distinguish spikes from persistent faults."""
    return anomalies.context(
        read_anomalies(spark, data_dir), read_readings(spark, data_dir)
    )


def fleet_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which enough machines were anomalous to suggest a common cause."""
    return anomalies.find_fleet_incidents(
        read_readings(spark, data_dir), read_anomalies(spark, data_dir)
    )


def reconcile_anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomaly log entries that are duplicated or have no matching reading."""
    return anomalies.find_log_discrepancies(
        read_anomalies(spark, data_dir), read_readings(spark, data_dir)
    )
