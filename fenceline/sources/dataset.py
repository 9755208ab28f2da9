"""Readers for input tables in a data directory, at `<name>.parquet` (export layout) or `<name>` (store layout)."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fenceline import schemas
from fenceline.functions.times import within
from fenceline.settings import SPLIT_BYTES_SETTING, get_split_bytes, get_task_bytes
from fenceline.sources.files import Folder
from fenceline.sources.store import Store
from fenceline.sources.tables import DatePartitionedTable

# Start and end timestamps, both inclusive.
Period = tuple[datetime, datetime]

# Stored samples expand by at least this factor when read, since labels repeat in every scrape.
_SAMPLE_EXPANSION = 8


def read_readings(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read temperature and humidity readings, optionally filtered to those sent within `period`."""
    return _read_date_partitioned(
        Store(Folder(spark, data_dir)).readings, data_dir, schemas.READINGS, period
    )


def read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the normal range for each machine and method."""
    table = Store(Folder(spark, data_dir)).ranges
    return (
        table.read()
        if table.folder.exists()
        else _read(spark, data_dir, "anomaly_range", schemas.RANGES)
    )


def read_anomalies(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the anomaly log (one row per flagged reading and method), optionally for readings sent within `period`."""
    return _read_date_partitioned(
        Store(Folder(spark, data_dir)).anomalies, data_dir, schemas.ANOMALIES, period
    )


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fault labels that inspectors assigned to a subset of the readings."""
    return _read(spark, data_dir, "reading_reviews", schemas.VERDICTS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the sensor topic."""
    return _read(spark, data_dir, "sensor_messages", schemas.MESSAGES)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read packet capture frames."""
    return _read(spark, data_dir, "packet_capture", schemas.CAPTURE)


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read host and broker metrics in small splits, since a task holds its split uncompressed before a wide shuffle."""
    folder = _resolve_table_folder(spark, data_dir, "metric_samples")
    max_split_bytes = max(get_task_bytes(spark) // _SAMPLE_EXPANSION, 1)
    if min(folder.size(), get_split_bytes(spark)) <= max_split_bytes:
        return _scan(folder, schemas.SAMPLES)
    return _scan_with_split_size(folder, schemas.SAMPLES, max_split_bytes)


def _read_date_partitioned(
    table: DatePartitionedTable,
    data_dir: str,
    table_schema: StructType,
    period: Period | None,
) -> DataFrame:
    if table.folder.names("day="):
        return (table.read_between(*period) if period else table.read()).select(
            *table_schema.names
        )
    exported = _read(table.folder.spark, data_dir, table.folder.name, table_schema)
    return exported.filter(within(table.dated_by, *period)) if period else exported


def _read(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType
) -> DataFrame:
    return _scan(_resolve_table_folder(spark, data_dir, name), table_schema)


def _resolve_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    folder = Folder(spark, data_dir) / name
    return folder if folder.exists() else Folder(spark, f"{folder.path}.parquet")


def _scan(folder: Folder, table_schema: StructType) -> DataFrame:
    return (
        folder.spark.read.schema(table_schema)
        .parquet(folder.path)
        .select(*table_schema.names)
    )


def _scan_with_split_size(
    folder: Folder, table_schema: StructType, max_split_bytes: int
) -> DataFrame:
    """Run `_scan` with a custom split size, without changing the caller's session configuration.

    A scan takes its split size from the session that created it, so it is created in a separate session and shared
    through a global temporary view.
    """
    spark = folder.spark
    scan_session = folder.spark.newSession()
    for name, value in spark.conf.getAll.items():
        if not name.startswith("spark.") or spark.conf.isModifiable(name):
            scan_session.conf.set(name, value)
    scan_session.conf.set(SPLIT_BYTES_SETTING, max_split_bytes)
    view = f"scan_{uuid.uuid4().hex}"
    _scan(Folder(scan_session, folder.path), table_schema).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
