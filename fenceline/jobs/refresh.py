"""Refresh ranges: refit every machine on its trailing day, stage the result, and upsert it."""

from datetime import datetime

from pyspark.sql import DataFrame

from fenceline.functions.times import floor_datetime, time_lit
from fenceline.operators.ranges import (
    DEFAULT_RULES,
    RANGE_KEYS,
    REFRESH_PERIOD,
    RangeRules,
    assign_ids,
    fit_ranges,
    merge_ranges,
    filter_lookback_window,
)
from fenceline.schemas import RANGES, READINGS
from fenceline.sources.database import (
    RANGES_TABLE,
    READINGS_TABLE,
    Database,
    DuplicateKeyError,
)
from fenceline.sources.store import Store
from fenceline.sources.workspace import materialize


class ConcurrentRefreshError(RuntimeError):
    """Raised when a concurrent refresh modified the range table. The failed run commits no changes."""


def latest_run_time(now: datetime) -> datetime:
    """Return the latest scheduled run time as of `now`. Missed runs are skipped, since the latest supersedes them."""
    return floor_datetime(now, REFRESH_PERIOD)


def refresh_ranges(
    store: Store,
    run_time: datetime,
    readings: DataFrame | None = None,
    *,
    rules: RangeRules = DEFAULT_RULES,
    exact: bool = False,
    open_end: bool = False,
) -> int:
    """Refit on the lookback window before `run_time` and return the new version of the range table.

    `readings` defaults to the store's readings. An interrupted run leaves the previous version in place.
    """
    base = store.ranges.version()
    if readings is None:
        readings = store.readings.read_between(run_time - rules.lookback)
    fitted_ranges = fit_ranges(
        filter_lookback_window(readings, run_time, rules.lookback, open_end),
        rules,
        exact,
    )
    return upsert_ranges(store, stage_ranges(store, fitted_ranges, run_time), base)


def stage_ranges(
    store: Store, fitted_ranges: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the staging table with `fitted_ranges` and read it back, so that the fit is computed only once."""
    return store.staged_ranges.replace(
        fitted_ranges.withColumn("updated_at", time_lit(run_time))
    )


def upsert_ranges(store: Store, staged: DataFrame, base: int) -> int:
    """Merge `staged` into version `base` and publish the next version. Only one run per base version can commit."""
    if not store.ranges.publish(
        merge_ranges(store.ranges.read(base), staged), base + 1
    ):
        raise ConcurrentRefreshError(
            f"Version {base + 1} of {store.ranges.folder.path} was written by another run."
        )
    return base + 1


def refresh_in_database(
    database: Database, run_time: datetime, rules: RangeRules = DEFAULT_RULES
) -> None:
    """Refresh the ranges in a relational database from its readings. If runs overlap, only one succeeds."""
    database.create(RANGES_TABLE, RANGES, unique=[["id"], RANGE_KEYS])
    base = database.version(RANGES_TABLE)
    existing_ranges = materialize(database.read(RANGES_TABLE, RANGES))
    fitted_ranges = fit_ranges(
        database.read(READINGS_TABLE, READINGS, since=run_time - rules.lookback), rules
    )
    staged = materialize(fitted_ranges.withColumn("updated_at", time_lit(run_time)))
    try:
        database.replace_by_id(
            RANGES_TABLE, assign_ids(existing_ranges, staged), as_version=base + 1
        )
    except DuplicateKeyError as exc:
        raise ConcurrentRefreshError(
            f"The table {RANGES_TABLE} was changed by another run."
        ) from exc
