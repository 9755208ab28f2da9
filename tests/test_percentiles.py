"""Compare approximate percentiles with exact ranks, on groups large enough to trigger sketch compression."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fenceline import schemas
from fenceline.functions.measures import MEASURES
from fenceline.functions.times import HOUR
from fenceline.operators.summaries import SUMMARY_SIZE, merge_summaries, summarise_hours
from fenceline.plans import ranges, readings
from fenceline.plans.defaults import AS_OF
from fenceline.sources.dataset import read_readings
from tests.building import make_arrow_table, at, make_df
from tests.comparing import collect_sorted_rows

ROWS = 150_000


@pytest.fixture(scope="module")
def history():
    """Generate skewed readings for two high-volume and many low-volume machines, mostly in the last hour."""
    rng = np.random.default_rng(4)
    is_hot_key = rng.random(ROWS) < 0.97
    hot_keys = rng.choice(["a", "b"], ROWS, p=[0.9, 0.1])
    machine_ids = np.where(is_hot_key, hot_keys, rng.integers(0, 400, ROWS).astype(str))
    age_seconds = np.where(
        rng.random(ROWS) < 0.5,
        rng.integers(1, 3601, ROWS),
        rng.integers(-3600, 80 * 3600, ROWS),
    )
    return pa.table(
        {
            "id": np.arange(ROWS),
            "machine_id": machine_ids,
            "temperature": np.where(
                rng.random(ROWS) < 0.01,
                np.inf,
                rng.standard_t(3, ROWS) + age_seconds / 36_000,
            ),
            "humidity": np.where(
                machine_ids == "7", np.nan, rng.normal(50, 5, ROWS).round(2)
            ),
            "sent_time": np.datetime64(AS_OF, "us")
            - age_seconds.astype("timedelta64[s]"),
        }
    )


@pytest.fixture(scope="module")
def history_dir(history, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("history")
    (data_dir / "sensor_data").mkdir()
    for i, batch in enumerate(history.to_batches(ROWS // 7)):
        pq.write_table(pa.table(batch), data_dir / "sensor_data" / f"{i}.parquet")
    pq.write_table(
        make_arrow_table(schemas.RANGES, []), data_dir / "anomaly_range.parquet"
    )
    return str(data_dir)


def sorted_finite(values) -> np.ndarray:
    return np.sort(np.asarray(values)[np.isfinite(values)])


def assert_near_rank(
    estimate, values: np.ndarray, probability: float, rank_tolerance: float
):
    if not len(values):
        assert estimate is None
        return
    rank = math.ceil(Fraction(str(probability)) * len(values))
    assert (
        estimate
        in values[max(rank - 1 - int(rank_tolerance), 0) : rank + int(rank_tolerance)]
    )


def test_quantile_and_iqr_bounds_are_within_rank_tolerance(spark, history, history_dir):
    readings_by_machine = dict(list(history.to_pandas().groupby("machine_id")))
    tails, quartiles = (
        query(spark, history_dir).collect()
        for query in (ranges.quantile_bounds, ranges.iqr_bounds)
    )
    assert {row.machine_id: row.readings for row in tails} == {
        name: len(rows) for name, rows in readings_by_machine.items()
    }
    for row in tails:
        for measure in MEASURES:
            values = sorted_finite(readings_by_machine[row.machine_id][measure.name])
            assert_near_rank(
                row[measure.lower], values, 0.001, 1 + len(values) / 10_000
            )
            assert_near_rank(
                row[measure.upper], values, 0.999, 1 + len(values) / 10_000
            )
    assert len(quartiles) == 2 * len(readings_by_machine)
    for row in quartiles:
        values = sorted_finite(readings_by_machine[row.machine_id][row.measure])
        assert row.value_count == len(values)
        assert_near_rank(row.q1, values, 0.25, 1 + len(values) / 10_000)
        assert_near_rank(row.q3, values, 0.75, 1 + len(values) / 10_000)
        fences = (
            (row.q1 - 10 * (row.q3 - row.q1), row.q3 + 10 * (row.q3 - row.q1))
            if len(values)
            else (None, None)
        )
        assert (row.lower_fence, row.upper_fence) == fences


def test_refresh_fits_all_readings_since_lookback_start(spark, history, history_dir):
    history_pdf = history.to_pandas()
    readings_by_machine = dict(
        list(
            history_pdf[history_pdf.sent_time >= AS_OF - 24 * HOUR].groupby(
                "machine_id"
            )
        )
    )
    refreshed = ranges.refresh_anomaly_ranges(spark, history_dir).collect()
    assert sorted(row.id for row in refreshed) == list(
        range(1, 2 * len(readings_by_machine) + 1)
    )
    for row in refreshed:
        assert row.updated_at == AS_OF
        if row.method == "quantile":
            values = sorted_finite(readings_by_machine[row.machine_id].temperature)
            assert_near_rank(row.min_temp, values, 0.001, 1 + len(values) / 10_000)
            assert_near_rank(row.max_temp, values, 0.999, 1 + len(values) / 10_000)


def test_merged_hourly_summaries_approximate_each_lookback(spark, history, history_dir):
    history_pdf, expected = history.to_pandas(), {}
    for hours in (6, 24, 72):
        recent_pdf = history_pdf[
            history_pdf.sent_time.between(AS_OF - hours * HOUR, AS_OF, inclusive="left")
        ]
        for machine, rows in recent_pdf.groupby("machine_id"):
            expected |= {
                (machine, measure.name, hours): sorted_finite(rows[measure.name])
                for measure in MEASURES
            }
    merged = {
        row[:3]: row
        for row in ranges.summary_merged_bounds(spark, history_dir).collect()
    }
    assert merged.keys() == {key for key, values in expected.items() if len(values)}
    for key, row in merged.items():
        assert row.value_count == len(expected[key])
        for estimate, probability in zip(
            row[4:], (0.001, 0.25, 0.75, 0.999), strict=True
        ):
            assert_near_rank(
                estimate, expected[key], probability, row.value_count / SUMMARY_SIZE
            )
    maxima = (
        summarise_hours(read_readings(spark, history_dir))
        .agg(F.max(size("marks")), F.max("stride"))
        .first()
    )
    assert maxima[0] <= SUMMARY_SIZE and maxima[1] > 1


def test_summary_samples_at_stride_and_keeps_last_value(spark, any_slices):
    readings_df = make_df(
        spark,
        schemas.READINGS,
        [(n, "m", float(n), None, at(n)) for n in range(1, 102)],
    )
    summaries_df = summarise_hours(readings_df, size=4)
    assert collect_sorted_rows(summaries_df) == [
        ("m", "temperature", at(0), 101, 26, [26.0, 52.0, 78.0, 101.0])
    ]
    with pytest.raises(ValueError, match="no full hour"):
        merge_summaries(summaries_df, at(1800), [1])


def test_fleet_overview(spark, history, history_dir):
    history_pdf = history.to_pandas()
    readings_by_hour = dict(
        list(history_pdf.groupby(history_pdf.sent_time.dt.floor("h")))
    )
    overview = readings.fleet_hourly_overview(spark, history_dir).collect()
    assert {row.hour_start: row.readings for row in overview} == {
        hour: len(rows) for hour, rows in readings_by_hour.items()
    }
    for row in overview:
        rows = readings_by_hour[row.hour_start]
        assert row.machines == pytest.approx(rows.machine_id.nunique(), rel=0.05, abs=2)
        for prefix, measure in (("temp", "temperature"), ("hum", "humidity")):
            values = sorted_finite(rows[measure])
            for name, probability in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
                assert_near_rank(
                    row[f"{prefix}_{name}"], values, probability, 1 + len(values) / 1000
                )
