"""Session settings that control task, batch and broadcast sizes. None of them affects results."""

import re

from pyspark.sql import SparkSession

SLICE_ROWS_SETTING = "spark.fenceline.sliceRows"
TASK_BYTES_SETTING = "spark.fenceline.taskBytes"
BATCH_BYTES_SETTING = "spark.fenceline.batchBytes"
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task should process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "1000000"))


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target number of uncompressed bytes for a task to merge or sort."""
    return _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, "64m"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of file bytes per micro-batch. A single larger file may exceed this limit."""
    return _parse_bytes(spark.conf.get(BATCH_BYTES_SETTING, "1g"))


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of file bytes that Spark assigns to one input partition."""
    return _parse_bytes(spark.conf.get(SPLIT_BYTES_SETTING))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. A negative value means broadcasting is disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
