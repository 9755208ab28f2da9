"""Shared fixtures for the Spark session, generated test data and output folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fenceline.session import build_session
from fenceline.sources.files import Folder
from tests.building import SMALL_SLICES, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "fenceline tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Treat small groups as hot keys, so that tests exercise the skew handling used for large tables."""
    with settings(spark, SMALL_SLICES):
        yield


@pytest.fixture(params=["whole", "split"])
def any_slices(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run the test with and without hot-key splitting."""
    with settings(spark, SMALL_SLICES if request.param == "split" else {}):
        yield
