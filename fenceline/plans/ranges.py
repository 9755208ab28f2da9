"""Queries that fit, refresh and audit the normal ranges."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.times import DAY, HOUR, MINUTE, time_lit
from fenceline.jobs.load import new_store
from fenceline.jobs.refresh import latest_run_time, refresh_ranges, stage_ranges
from fenceline.operators.ranges import (
    RANGE_KEYS,
    RangeRules,
    fit_ranges,
    latest_per_method,
    filter_lookback_window,
)
from fenceline.operators.rolling import rolling_ranges
from fenceline.operators.summaries import SUMMARIES, merge_summaries, summarise_hours
from fenceline.operators.trimming import trim_outliers
from fenceline.plans.defaults import AS_OF
from fenceline.reports import ranges
from fenceline.schemas import BOUNDS
from fenceline.sources.dataset import read_ranges, read_readings
from fenceline.sources.tables import DatePartitionedTable
from fenceline.sources.workspace import create_workspace

# Scheduler trigger times: two refreshes, three missed during an outage, then two more.
_WAKE_UPS = tuple(AS_OF - minutes * MINUTE for minutes in (30, 25, 5, 0))


def refresh_anomaly_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the range table with approximate percentiles of all readings sent since one day before `as_of`."""
    store = new_store(read_ranges(spark, data_dir))
    recent_readings = read_readings(spark, data_dir, (as_of - DAY, datetime.max))
    return store.ranges.read(
        refresh_ranges(store, as_of, recent_readings, open_end=True)
    )


def upsert_exact_bounds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert ranges fitted with exact percentiles and return the table with each row's change type for auditing."""
    store = new_store(read_ranges(spark, data_dir))
    before = store.ranges.read()
    recent_readings = read_readings(spark, data_dir, (as_of - DAY, as_of))
    after = store.ranges.read(refresh_ranges(store, as_of, recent_readings, exact=True))
    return ranges.describe_changes(before, store.staged_ranges.read(), after)


def scheduled_range_refreshes(
    spark: SparkSession,
    data_dir: str,
    wake_ups: Sequence[datetime] = _WAKE_UPS,
    interrupted: Sequence[datetime] = _WAKE_UPS[1:2],
) -> DataFrame:
    """Simulate failure recovery: run an exact refresh per scheduler trigger and snapshot the range table after each.

    Missed runs between triggers are not backfilled. The first attempt of an `interrupted` run stops after staging.
    """
    store = new_store(read_ranges(spark, data_dir))
    snapshots = []
    for trigger_time in wake_ups:
        run_time = latest_run_time(trigger_time)
        readings = read_readings(spark, data_dir, (run_time - DAY, run_time))
        if trigger_time in interrupted:
            stage_ranges(
                store,
                fit_ranges(filter_lookback_window(readings, run_time), exact=True),
                run_time,
            )
        table = store.ranges.read(refresh_ranges(store, run_time, readings, exact=True))
        snapshots.append(
            table.select(
                time_lit(run_time).alias("run_time"),
                *RANGE_KEYS,
                *BOUNDS.names,
                "updated_at"
            )
        )
    return reduce(DataFrame.union, snapshots)


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's long-run range between its tail percentiles."""
    return ranges.tail_ranges(read_readings(spark, data_dir))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's quartiles and IQR fences over its full history."""
    return ranges.quartile_fences(read_readings(spark, data_dir))


def latest_bounds_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest range per method, which a consumer with global scope applies to every machine."""
    return latest_per_method(read_ranges(spark, data_dir))


def rolling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ranges that each five-minute refresh would have produced."""
    return rolling_ranges(read_readings(spark, data_dir)).select(
        "machine_id", "refresh_time", "method", "readings", *BOUNDS.names
    )


def bounds_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day drift of each machine's range."""
    return ranges.daily_drift(read_readings(spark, data_dir))


def stale_bounds_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit each machine's ranges. Refreshes never delete rows, so stale or invalid ranges can persist."""
    return ranges.audit_ranges(
        read_readings(spark, data_dir), read_ranges(spark, data_dir), as_of
    )


def summary_merged_bounds(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_hours: Sequence[int] = (6, 24, 72),
) -> DataFrame:
    """Write hourly sketches, then merge them into bounds for each lookback window without rescanning readings."""
    summaries = DatePartitionedTable(
        create_workspace(spark, "summaries"), SUMMARIES, "hour_start"
    )
    summaries.append(summarise_hours(read_readings(spark, data_dir)), "history")
    return merge_summaries(
        summaries.read_between(as_of - max(lookback_hours) * HOUR, as_of),
        as_of,
        lookback_hours,
    )


def trimmed_refit_bounds(
    spark: SparkSession, data_dir: str, multiplier: float = 3.0
) -> DataFrame:
    """Refit ranges after trimming the outliers that would widen them."""
    return trim_outliers(
        read_readings(spark, data_dir), RangeRules(multiplier=multiplier)
    )
