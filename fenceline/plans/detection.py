"""Queries that score stored readings against ranges and evaluate detection quality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.times import DAY
from fenceline.operators.ranges import fit_ranges, filter_lookback_window
from fenceline.operators.rolling import score_as_of
from fenceline.operators.scoring import Scope, find_anomalies, is_anomaly, score
from fenceline.plans.defaults import AS_OF
from fenceline.reports import tuning
from fenceline.sources.dataset import read_ranges, read_readings, read_verdicts
from fenceline.sources.workspace import materialize, write_table

_FLAGS = ("temp_anomaly", "hum_anomaly")
_LOGGED = (
    "id",
    "method",
    "machine_id",
    "temperature",
    "humidity",
    "sent_time",
    *_FLAGS,
)


def fit_and_detect(
    spark: SparkSession, data_dir: str, since: datetime = AS_OF - DAY
) -> DataFrame:
    """Fit per-machine ranges on the day before `since`, then detect anomalies from `since` onwards."""
    training_readings = filter_lookback_window(
        read_readings(spark, data_dir, (since - DAY, since)), since
    )
    fitted_ranges = materialize(fit_ranges(training_readings, exact=True))
    return find_anomalies(
        read_readings(spark, data_dir, (since, datetime.max)), fitted_ranges
    ).select(*_LOGGED)


def score_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an anomaly log from all readings, using one global range per method."""
    anomalies = find_anomalies(
        read_readings(spark, data_dir), read_ranges(spark, data_dir), Scope.GLOBAL
    )
    return write_table(anomalies.select(*_LOGGED), "anomaly_log", dated_by="sent_time")


def score_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading against each of its machine's ranges."""
    scored = score(read_readings(spark, data_dir), read_ranges(spark, data_dir))
    return scored.select(
        "id", "method", "machine_id", *_FLAGS, is_anomaly().alias("is_anomaly")
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest readings against their machine's point-in-time ranges and return the anomalies."""
    scored = score_as_of(read_readings(spark, data_dir))
    return scored.filter(is_anomaly()).select(
        "id", "method", "machine_id", "refresh_time", *_FLAGS
    )


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two detection methods for each machine."""
    return tuning.compare_methods(
        read_readings(spark, data_dir), read_ranges(spark, data_dir)
    )


def scope_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's false alarms and missed anomalies when using a global range instead of its own."""
    return tuning.compare_scopes(
        read_readings(spark, data_dir), read_ranges(spark, data_dir)
    )


def fence_multiplier_sweep(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = tuning.MULTIPLIERS,
) -> DataFrame:
    """Count the values flagged under each IQR fence multiplier."""
    return tuning.sweep_multipliers(read_readings(spark, data_dir), multipliers)


def lookback_sweep(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = tuning.LOOKBACK_HOURS
) -> DataFrame:
    """Count the readings flagged when ranges are fitted on different lookback windows."""
    return tuning.sweep_lookbacks(read_readings(spark, data_dir), hours)


def detector_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each method's stored ranges against inspector labels."""
    readings = read_readings(spark, data_dir)
    ranges = read_ranges(spark, data_dir)
    return tuning.evaluate_against_labels(
        readings, ranges, read_verdicts(spark, data_dir)
    )
