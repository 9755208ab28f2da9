"""Tests for fitting and refreshing anomaly ranges, and for scoring readings against them."""

import math

import pytest

from fenceline import schemas
from fenceline.functions.measures import out_of_range
from fenceline.functions.times import DAY, MINUTE
from fenceline.jobs import refresh
from fenceline.jobs.load import load_ranges, load_readings
from fenceline.operators.ranges import (
    RangeRules,
    fit_ranges,
    merge_ranges,
    filter_lookback_window,
)
from fenceline.operators.rolling import rolling_ranges
from fenceline.operators.scoring import Scope, find_anomalies, score
from fenceline.sources.store import Store
from tests.building import at, make_df
from tests.comparing import collect_sorted_rows

STORED_RANGES = [
    (1, "A", 10.0, 20.0, None, None, "quantile", at(0)),
    (2, "B", 30.0, 40.0, None, None, "quantile", at(0)),
]


def make_readings_df(spark, **temps_by_machine):
    pairs = [
        (machine, value)
        for machine, values in temps_by_machine.items()
        for value in values
    ]
    return make_df(
        spark,
        schemas.READINGS,
        [(n, *pair, None, at(n)) for n, pair in enumerate(pairs)],
    )


@pytest.fixture
def store(spark, folder):
    store = Store(folder)
    load_ranges(store, make_df(spark, schemas.RANGES, STORED_RANGES))
    load_readings(store, make_readings_df(spark, A=[11.0, 21.0], C=[5.0]))
    return store


@pytest.mark.parametrize("exact", [False, True])
def test_fit_ranges_returns_observed_quantiles_and_iqr_fences(spark, exact):
    readings_df = make_readings_df(
        spark,
        few=[1.0, 2.0, 3.0, 4.0, math.inf],
        flat=[5.0] * 3,
        many=map(float, range(1, 2001)),
        none=[None, math.nan],
    )
    assert collect_sorted_rows(
        fit_ranges(readings_df, exact=exact).select(
            "machine_id", "method", "min_temp", "max_temp"
        )
    ) == [
        ("few", "iqr", -19, 23),
        ("few", "quantile", 1, 4),
        ("flat", "iqr", 5, 5),
        ("flat", "quantile", 5, 5),
        ("many", "iqr", -9500, 11500),
        ("many", "quantile", 2, 1998),
        ("none", "iqr", None, None),
        ("none", "quantile", None, None),
    ]


def test_out_of_range_uses_inclusive_bounds_skips_nulls_and_flags_nan(spark):
    cases = [
        (10.0, 10.0, 20.0, False),
        (20.0, 10.0, 20.0, False),
        (20.01, 10.0, 20.0, True),
        (99.0, None, 20.0, False),
        (None, 10.0, math.nan, False),
        (math.nan, None, 20.0, False),
        (math.nan, 10.0, 20.0, True),
        (15.0, 10.0, math.nan, True),
        (math.inf, 10.0, math.inf, False),
    ]
    df = make_df(
        spark, "value double, lower double, upper double, expected boolean", cases
    )
    actual = df.select(out_of_range(df.value, df.lower, df.upper)).collect()
    assert [flag for (flag,) in actual] == [case[-1] for case in cases]


def test_global_scope_scores_all_machines_against_last_inserted_range(spark):
    readings_df = make_readings_df(spark, A=[15.0], unknown=[15.0])
    ranges_df = make_df(spark, schemas.RANGES, STORED_RANGES)
    assert collect_sorted_rows(
        find_anomalies(readings_df, ranges_df, Scope.GLOBAL).select("machine_id")
    ) == [("A",), ("unknown",)]
    assert collect_sorted_rows(
        score(readings_df, ranges_df).select("machine_id", "temp_anomaly")
    ) == [("A", False)]
    assert score(readings_df, ranges_df.limit(0), Scope.GLOBAL).isEmpty()


def test_lookback_window_includes_start_and_excludes_end_unless_open_ended(spark):
    readings_df = make_readings_df(spark, m=[0.0] * 4)
    lookback = at(2) - at(1)
    assert collect_sorted_rows(
        filter_lookback_window(readings_df, at(2), lookback).select("id")
    ) == [(1,)]
    assert collect_sorted_rows(
        filter_lookback_window(readings_df, at(2), lookback, open_end=True).select("id")
    ) == [(1,), (2,), (3,)]


def test_upsert_preserves_ids_writes_nulls_and_assigns_new_ids_in_key_order(
    spark, any_slices
):
    new_machines = [f"new {i:03}" for i in range(70)]
    staged_rows = [
        (machine, None, None, None, None, "quantile", at(9))
        for machine in [*reversed(new_machines), "A"]
    ]
    merged_df = merge_ranges(
        make_df(spark, schemas.RANGES, STORED_RANGES),
        make_df(spark, schemas.STAGED_RANGES, staged_rows),
    )
    assert collect_sorted_rows(
        merged_df.select("id", "machine_id", "min_temp", "updated_at")
    ) == [
        (1, "A", None, at(9)),
        (2, "B", 30.0, at(0)),
        *(
            (range_id, machine, None, at(9))
            for range_id, machine in enumerate(new_machines, start=3)
        ),
    ]


def test_refresh_is_idempotent(store):
    assert refresh.refresh_ranges(store, at(300)) == 2
    first_result = collect_sorted_rows(store.ranges.read())
    assert [(row[0], row[1], row[6]) for row in first_result] == [
        (1, "A", "quantile"),
        (2, "B", "quantile"),
        (3, "A", "iqr"),
        (4, "C", "iqr"),
        (5, "C", "quantile"),
    ]
    refresh.refresh_ranges(store, at(300))
    assert collect_sorted_rows(store.ranges.read()) == first_result


def test_refresh_write_failure_leaves_table_unchanged(store, monkeypatch):
    def failing_merge(stored_df, staged_df):
        return stored_df.filter("id = 1 OR raise_error('made-up failure') IS NULL")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "merge_ranges", failing_merge)
        with pytest.raises(Exception, match="made-up failure"):
            refresh.refresh_ranges(store, at(300))
    assert collect_sorted_rows(store.ranges.read()) == STORED_RANGES
    assert refresh.refresh_ranges(store, at(300)) == 2


def test_only_one_concurrent_refresh_commits(store):
    base_version = store.ranges.version()
    stale_staged_ranges = refresh.stage_ranges(
        store, fit_ranges(store.readings.read()), at(300)
    )
    refresh.refresh_ranges(store, at(600))
    with pytest.raises(refresh.ConcurrentRefreshError):
        refresh.upsert_ranges(store, stale_staged_ranges, base_version)
    assert {row.updated_at for row in store.ranges.read().collect()} == {at(0), at(600)}


def test_latest_run_time_rounds_down_to_schedule_interval():
    assert [refresh.latest_run_time(at(second)) for second in (299.9, 300, 1799)] == [
        at(0),
        at(300),
        at(1500),
    ]


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="tail percentiles"):
        RangeRules(lower_tail=0)
    with pytest.raises(ValueError, match="whole number of steps"):
        rolling_ranges(
            make_readings_df(spark, m=[1.0]), 7 * MINUTE, RangeRules(lookback=DAY)
        )
