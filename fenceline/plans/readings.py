"""Queries that clean, aggregate and inspect the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fenceline.plans.defaults import AS_OF
from fenceline.reports import readings
from fenceline.sources.dataset import read_ranges, read_readings
from fenceline.sources.workspace import write_table


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered readings and write the result to a new table."""
    return write_table(
        readings.drop_duplicate_readings(read_readings(spark, data_dir)),
        "sensor_data",
        dated_by="sent_time",
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting outages, during which range checks could not detect anomalies."""
    return readings.find_outages(read_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at a constant value, which is usually well within their normal range."""
    return readings.find_stuck_runs(read_readings(spark, data_dir))


def late_arrival_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the lateness of each machine's out-of-order readings to help choose a watermark delay."""
    return readings.summarise_late_arrivals(read_readings(spark, data_dir), as_of)


def reading_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute, hourly and daily rollups for each machine."""
    return write_table(
        readings.roll_up(read_readings(spark, data_dir)),
        "reading_rollups",
        dated_by="window_start",
    )


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a common five-minute grid so that machines can be compared."""
    return readings.resample(read_readings(spark, data_dir))


def smoothed_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check smoothed temperatures against each machine's range to distinguish drift from isolated spikes."""
    return readings.check_smoothed_temperature(
        read_readings(spark, data_dir), read_ranges(spark, data_dir)
    )


def fleet_hourly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly statistics for the whole fleet, using sketches to reduce cost."""
    return readings.fleet_overview(read_readings(spark, data_dir))
