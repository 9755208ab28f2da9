"""Queries that fit models to the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.times import DAY
from fenceline.models import clusters, cycles, faults, joint, outliers, segments
from fenceline.plans.defaults import AS_OF
from fenceline.sources.dataset import read_readings, read_verdicts


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each machine's history at sustained temperature level shifts, which invalidate its range."""
    return segments.find_level_segments(read_readings(spark, data_dir))


def machine_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four groups with similar operating conditions that could share a range."""
    return clusters.cluster_profiles(
        clusters.machine_profiles(read_readings(spark, data_dir))
    )


def joint_outlier_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's multivariate outliers in temperature and humidity."""
    return joint.find_joint_outliers(read_readings(spark, data_dir))


def daily_cycle_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's expected temperature and range by hour of day."""
    return cycles.hourly_baseline(read_readings(spark, data_dir))


def learned_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised outlier score for each reading, relative to its machine."""
    return outliers.score_outliers(read_readings(spark, data_dir))


def fault_classifier(
    spark: SparkSession, data_dir: str, since: datetime = AS_OF - DAY
) -> DataFrame:
    """Predict the fault probability of each reading from `since` onwards, training on earlier labels."""
    return faults.predict_faults(
        read_readings(spark, data_dir), read_verdicts(spark, data_dir), since
    )
