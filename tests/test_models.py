"""Tests for the trained models, using held-out labels and model invariants."""

import math

import numpy as np
import pandas as pd
import pytest

from fenceline import schemas
from fenceline.models.clusters import cluster_profiles
from fenceline.models.cycles import hourly_baseline
from fenceline.models.faults import predict_faults
from tests.building import at, make_df
from tests.comparing import collect_sorted_rows

FEATURE_COLUMNS = ["median_temp", "median_humidity"]
CENTROID_COLUMNS = ["centre_temp", "centre_humidity"]


def compute_roc_auc(scores: pd.Series, is_fault: pd.Series) -> float:
    n_pos, n_neg = is_fault.sum(), (~is_fault).sum()
    assert min(n_pos, n_neg) >= 100
    return (scores.rank()[is_fault].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_good_clusters(result: pd.DataFrame):
    points = result[FEATURE_COLUMNS].to_numpy()
    assert result.cluster.nunique() == min(
        4, len(result[FEATURE_COLUMNS].drop_duplicates())
    )
    assert result.cluster.between(0, 3).all()
    assert result[CENTROID_COLUMNS].to_numpy() == pytest.approx(
        result.groupby("cluster")[FEATURE_COLUMNS].transform("mean").to_numpy()
    )
    assigned_sq_dist = ((points - result[CENTROID_COLUMNS].to_numpy()) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - result[CENTROID_COLUMNS].drop_duplicates().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.99
    temp_bands = np.array_split(
        result.sort_values(["median_temp", "machine_id"])[FEATURE_COLUMNS].to_numpy(), 4
    )
    assert (
        assigned_sq_dist.sum()
        <= sum(
            ((band - band.mean(axis=0)) ** 2).sum() for band in temp_bands if len(band)
        )
        + 1e-9
    )


def test_predict_faults_scores_every_reading_with_insufficient_labels(spark):
    rows = [
        (1, "m", 1.0, 1.0, at(-1)),
        (2, "m", None, math.nan, at(0)),
        (3, "new", 1e308, 1.0, at(1)),
    ]
    verdicts_df = make_df(spark, schemas.VERDICTS, [(1, False)])
    predictions = collect_sorted_rows(
        predict_faults(make_df(spark, schemas.READINGS, rows), verdicts_df, at(0))
    )
    assert predictions == [
        (2, "m", pytest.approx(1 / 3), False),
        (3, "new", pytest.approx(1 / 3), False),
    ]


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.7)] * 9,
        [(0.1, 0.7)] * 9 + [(5.0, 5.0)],
        [(0.1, 0.7)] * 30 + [(0.1, 1.0), (0.1, 2.0), (0.1, 90.0)],
        np.random.default_rng(1).normal(size=(40, 2)).tolist(),
    ],
    ids=["one point", "two points", "bands that coincide", "no structure"],
)
def test_no_empty_clusters_given_enough_distinct_points(spark, points):
    rows = [(f"m{i}", *point) for i, point in enumerate(points)]
    profiles_df = make_df(
        spark, "machine_id string, median_temp double, median_humidity double", rows
    )
    assert_good_clusters(cluster_profiles(profiles_df).toArrow().to_pandas())


def test_hourly_baseline_matches_least_squares_fit(spark):
    rng = np.random.default_rng(2)
    seconds = rng.integers(0, 13 * 3600, 300)
    values = 20 + 3 * np.sin(seconds / 9000) + rng.normal(size=300)

    def build_design_matrix(seconds):
        angle = math.tau * seconds / 86_400
        return np.column_stack([np.ones(len(seconds)), np.sin(angle), np.cos(angle)])

    coefficients, (rss,), *_ = np.linalg.lstsq(build_design_matrix(seconds), values)
    rows = [
        (n, "m", values[n], None, at(int(second))) for n, second in enumerate(seconds)
    ]
    rows += [
        (-hour, "seen in eleven hours", 1.0, None, at(hour * 3600))
        for hour in range(1, 12)
    ]
    baseline = (
        hourly_baseline(make_df(spark, schemas.READINGS, rows))
        .orderBy("hour_of_day")
        .toArrow()
        .to_pandas()
    )
    assert baseline.expected.to_numpy() == pytest.approx(
        build_design_matrix(np.arange(24) * 3600) @ coefficients
    )
    assert (baseline.upper_bound - baseline.expected).to_numpy() == pytest.approx(
        3 * math.sqrt(rss / 300)
    )
