"""Tests that compare query output on small inputs with hand-calculated results."""

import pyarrow.parquet as pq
import pytest

from fenceline import schemas
from fenceline.functions.times import HOUR
from fenceline.plans import detection, streams
from tests.building import make_arrow_table, at, make_message, sample
from tests.comparing import get_query_plan, collect_sorted_rows

TABLE_SCHEMAS = {
    "sensor_data": schemas.READINGS,
    "anomaly_log": schemas.ANOMALIES,
    "anomaly_range": schemas.RANGES,
    "sensor_messages": schemas.MESSAGES,
    "metric_samples": schemas.SAMPLES,
}


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], rows),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def make_temperature_readings(*points):
    return [
        (reading_id, "m", temperature, None, at(seconds))
        for reading_id, (seconds, temperature) in enumerate(points)
    ]


def test_score_history_uses_point_in_time_ranges(spark, tables):
    readings = make_temperature_readings(
        (0, 20), (299, 21), (300, 22), (599, 40), (600, 39), (200_000, 38)
    )
    assert collect_sorted_rows(
        detection.score_history(spark, tables(sensor_data=readings))
    ) == [
        (2, "quantile", "m", at(300), True, False),
        (3, "iqr", "m", at(300), True, False),
        (3, "quantile", "m", at(300), True, False),
        (5, "iqr", "m", at(87_000), True, False),
        (5, "quantile", "m", at(87_000), True, False),
    ]


def test_lookback_sweep_applies_each_lookback_window_in_single_fit(spark, tables):
    sweep_df = detection.lookback_sweep(
        spark,
        tables(sensor_data=make_temperature_readings((0, 20), (3600, 30), (7200, 25))),
        [1, 2],
    )
    assert collect_sorted_rows(sweep_df) == [
        (1, "iqr", 2, 2, 1),
        (1, "quantile", 2, 2, 1),
        (2, "iqr", 2, 1, 1),
        (2, "quantile", 2, 1, 1),
    ]
    assert (
        get_query_plan(sweep_df).count("FileScan"),
        get_query_plan(sweep_df).count("FlatMapGroupsInArrow"),
    ) == (2, 1)


def test_future_timestamp_does_not_block_machine_status_updates(spark, tables):
    future_dated = make_message(1, "m", "15 1", at(0), sent=at(9999))
    late = make_message(3, "m", "15 1", at(20), sent=at(5))
    newest = make_message(2, "m", "21 1", at(10))
    invalid = make_message(5, "m", "", at(40))
    messages = [
        future_dated,
        newest,
        late,
        make_message(4, "new", "1 2", at(30)),
        invalid,
    ]
    data_dir = tables(
        sensor_messages=messages,
        anomaly_range=[(1, "m", 10, 20, None, None, "quantile", at(0))],
    )
    assert collect_sorted_rows(streams.stream_machine_status(spark, data_dir)) == [
        ("m", 3, 2, at(10), 21, 1, "anomalous"),
        ("new", 1, 4, at(30), 1, 2, "no_range"),
    ]


def test_late_reading_updates_windows_that_contain_it(spark, tables):
    half_day = 43_200
    data_dir = tables(
        sensor_data=make_temperature_readings((0, 20), (half_day, 22), (1, 19))
    )
    ranges_df = streams.stream_rolling_bounds(spark, data_dir, 12 * HOUR)
    assert collect_sorted_rows(
        ranges_df.select(
            "method", "window_end", "readings", "min_temp", "max_temp", "min_humidity"
        )
    ) == [
        ("iqr", at(half_day), 2, 9, 30, None),
        ("iqr", at(2 * half_day), 3, -11, 52, None),
        ("iqr", at(3 * half_day), 1, 22, 22, None),
        ("quantile", at(half_day), 2, 19, 20, None),
        ("quantile", at(2 * half_day), 3, 19, 22, None),
        ("quantile", at(3 * half_day), 1, 22, 22, None),
    ]
