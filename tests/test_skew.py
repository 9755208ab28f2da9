"""Compare the skew-safe operators with simple, single-task reference implementations."""

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from fenceline import schemas
from fenceline.functions.times import HOUR, MINUTE, from_micros, duration_micros
from fenceline.operators import cooldown, skew
from fenceline.operators.cooldown import throttle
from fenceline.operators.ordered import SLICE, OrderedGroups, add_global_row_number
from fenceline.operators.rolling import range_nth_smallest
from fenceline.operators.smoothing import smooth_exponentially
from fenceline.reports.anomalies import context
from fenceline.settings import SLICE_ROWS_SETTING
from tests.building import anomaly, at, make_df, settings
from tests.comparing import assert_same_table, get_query_plan, collect_sorted_rows

EVENTS_SCHEMA = "id long, key string, time timestamp_ntz, value double"


@pytest.fixture
def events(spark):
    """Generate events with one hot key, a few low-volume keys, a null key and many tied timestamps."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (n, rng.choice(keys), at(rng.choice([0, rng.randrange(99)])), rng.random())
        for n in range(400)
    ]
    return make_df(spark, EVENTS_SCHEMA, rows).repartition(3)


def test_sliced_windows_match_native_window_functions(events, small_slices):
    groups = OrderedGroups.of(events, ["key"], ["time", "id"])
    assert groups.is_split
    window = Window.partitionBy("key").orderBy("time", "id")
    group_size = count("*").over(Window.partitionBy("key"))
    lag_and_lead = [lag("id").over(window), lead("id").over(window)]
    cumulative_sums = [
        F.sum("id").over(window),
        F.sum("id").over(window.rowsBetween(0, Window.unboundedFollowing)),
    ]
    cases = [
        (
            groups.numbered(size="size"),
            ["position", "size"],
            [row_number().over(window), group_size],
        ),
        (groups.with_neighbours("id"), ["previous.id", "next.id"], lag_and_lead),
        (groups.running_sums({"sum": col("id")}), ["sum"], [F.sum("id").over(window)]),
        (
            groups.sums_both_ways({"sum": col("id")}),
            ["sum_up_to", "sum_from"],
            cumulative_sums,
        ),
        (
            groups.running_max("peak", col("value")),
            ["peak"],
            [F.max("value").over(window)],
        ),
    ]
    for result_df, actual_cols, expected_cols in cases:
        assert sorted(result_df.select("id", *actual_cols).collect()) == sorted(
            events.select("id", *expected_cols).collect()
        )


def test_global_row_number_is_consecutive_across_slices(events, small_slices):
    numbered_df = add_global_row_number(events, ["id"])
    assert collect_sorted_rows(numbered_df.select("id", "position")) == [
        (n, n + 1) for n in range(400)
    ]
    assert "SinglePartition" not in get_query_plan(
        numbered_df
    ) and "NestedLoop" not in get_query_plan(numbered_df)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    is_hot_key = col("id") % 3 == 0
    df = spark.range(300_000).withColumns(
        {"key": when(is_hot_key, -1).otherwise(col("id") % 999), "time": lit(0)}
    )
    with settings(spark, {SLICE_ROWS_SETTING: "5000"}):
        slice_sizes_df = (
            OrderedGroups.of(df, ["key"], ["time", "id"])
            .sliced()
            .groupBy("key", SLICE)
            .count()
        )
        assert slice_sizes_df.agg(F.max("count")).first()[0] < 2 * 5000
        assert not OrderedGroups.of(
            df.filter(~is_hot_key), ["key"], ["time", "id"]
        ).is_split


def test_slice_search_plans_and_runs_at_max_depth(events, small_slices):
    groups = OrderedGroups.of(events, ["key"], ["time", "id"])
    max_depth_groups = replace(groups, search_depth=30)
    assert_same_table(max_depth_groups.numbered(), groups.numbered())


def test_many_slices_keep_target_size_without_forcing_broadcast(spark, small_slices):
    df = spark.range(50_000).withColumn("key", greatest(col("id") % 1500, lit(500)))
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert (
        groups.sliced().groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        == 20
    )
    assert "Broadcast" not in get_query_plan(groups.numbered())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, events, small_slices, how):
    lookup_df = make_df(
        spark,
        "key string, tag int",
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
    )
    assert_same_table(
        skew.lookup(events, lookup_df, ["key"], how), events.join(lookup_df, "key", how)
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, events):
    lookup_df = make_df(spark, "key string, note string", [("hot", "x" * 2000)])
    for threshold, expect_broadcast in (("1k", False), ("1MB", True)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            plan = get_query_plan(skew.lookup(events, lookup_df, ["key"]), "extended")
        assert ("strategy=broadcast" in plan) == expect_broadcast


def test_suppressed_events_do_not_extend_cooldown(spark):
    seconds = [100, 1900, 3699, 3700, 7250, 7300]
    rows = [(second, "k", at(second), 0.0) for second in seconds] + [
        (1, "other", at(1900), 0.0)
    ]
    assert collect_sorted_rows(
        throttle(make_df(spark, EVENTS_SCHEMA, rows), ["key"], "time", HOUR).select(
            "id"
        )
    ) == [
        (1,),
        (100,),
        (3700,),
        (7300,),
    ]


def test_throttle_matches_sequential_scan(spark, any_slices, monkeypatch):
    monkeypatch.setattr(cooldown, "_WALK_BLOCKS", 16)
    rng = random.Random(2)
    seconds_by_key = {
        "steady": [rng.uniform(0, 1200) for _ in range(1500)],
        "bursts": [
            rng.randrange(0, 1200, 70) + rng.expovariate(0.5) for _ in range(1500)
        ],
        "ties": [rng.randrange(0, 600, 20) for _ in range(1500)],
        "sparse": [rng.uniform(-2e9, 1e5) for _ in range(60)],
        "tiny": [0, 59.999999, 60],
    }
    event_times = [
        (key, at(second))
        for key, seconds in seconds_by_key.items()
        for second in seconds
    ]
    rows = [
        (event_id, key, time, 0.0) for event_id, (key, time) in enumerate(event_times)
    ]
    expected, last_emitted = [], {}
    for event_id, key, time, _ in sorted(rows, key=lambda row: (row[2], row[0])):
        if key not in last_emitted or time - last_emitted[key] >= MINUTE:
            last_emitted[key] = time
            expected.append((event_id,))
    assert collect_sorted_rows(
        throttle(make_df(spark, EVENTS_SCHEMA, rows), ["key"], "time", MINUTE).select(
            "id"
        )
    ) == sorted(expected)


def test_throttle_needs_one_lookup_for_drifting_hourly_bursts_with_ties(
    spark, monkeypatch
):
    lookup_calls = []
    monkeypatch.setattr(
        cooldown,
        "lookup",
        lambda *args, **kwargs: lookup_calls.append(1) or skew.lookup(*args, **kwargs),
    )
    n_bursts, n_timestamps, n_ties = 24, 24, 520
    burst_index = floor(col("id") / (n_timestamps * n_ties))
    timestamp_index = floor(col("id") / n_ties) % n_timestamps
    time = from_micros(
        burst_index * (duration_micros(HOUR) - 1) + timestamp_index * 200_000 + 1000
    )
    events_df = spark.range(n_bursts * n_timestamps * n_ties).withColumns(
        {"key": col("id") < 0, "time": time}
    )
    assert collect_sorted_rows(
        throttle(events_df, ["key"], "time", HOUR).select("id")
    ) == [(n * 25 * n_ties,) for n in range(n_bursts)]
    assert len(lookup_calls) == 1


def test_zero_cooldown_keeps_all_events(events):
    assert throttle(events, ["key"], "time", timedelta(0)).count() == 400


def test_exponential_smoothing_matches_recurrence(events, any_slices):
    smoothed = (
        smooth_exponentially(
            OrderedGroups.of(events, ["key"], ["time", "id"]), "value", 0.1
        )
        .orderBy("time", "id")
        .collect()
    )
    assert len(smoothed) == 400
    for key in Counter(row.key for row in smoothed):
        rows = [row for row in smoothed if row.key == key]
        expected = accumulate(
            (row.value for row in rows),
            lambda level, value: level + 0.1 * (value - level),
        )
        assert [row.smoothed for row in rows] == pytest.approx(
            list(expected), rel=1e-12
        )


def test_window_mean_keeps_precision_with_extreme_values_outside_window(spark):
    values = {-1801: 1e300, -1800: 1.0, -1: 2.0, 0: 1e300, 1800: 4.0, 1801: -1e300}
    readings_df = make_df(
        spark,
        schemas.READINGS,
        [(s, "m", value, None, at(900 + s)) for s, value in values.items()],
    )
    anomalies_df = make_df(
        spark, schemas.ANOMALIES, [anomaly(1, "m", at(900)), anomaly(2, None, at(900))]
    )
    assert collect_sorted_rows(context(anomalies_df, readings_df)) == [
        (1, 2, 1, 1.5, 4.0, None, None),
        (2, 0, 0, None, None, None, None),
    ]


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=17))
def test_range_nth_smallest_matches_sorted_subarrays(values):
    intervals = [
        (start, stop) for stop in range(len(values) + 1) for start in range(stop)
    ]
    queries = [
        (start, stop, index)
        for start, stop in intervals
        for index in range(stop - start)
    ]
    actual = range_nth_smallest(np.array(values), *np.array(queries).T)
    assert actual.tolist() == [
        sorted(values[start:stop])[index] for start, stop, index in queries
    ]
