"""Room for intermediate results in the shared folder that `spark.checkpoint.dir` names."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from fenceline.sources.files import Folder
from fenceline.sources.tables import AppendTable, DatePartitionedTable

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_workspace(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique working directory path that is accessible to all executors."""
    return Folder(spark, _get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, name: str, dated_by: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table in a new workspace and return a DataFrame that reads from it."""
    folder = create_workspace(rows.sparkSession, name)
    table = (
        DatePartitionedTable(folder, rows.schema, dated_by)
        if dated_by
        else AppendTable(folder, rows.schema)
    )
    table.append(rows, "all")
    return table.read()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as Parquet and free shuffle files immediately. Prefer to `materialize` for large results."""
    spark = rows.sparkSession
    path = create_workspace(spark, prefix).path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to storage that survives executor loss, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    root = _get_checkpoint_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    # Local mode needs no shared storage, and Spark deletes its temporary directory when the application exits.
    spark.sparkContext.setCheckpointDir(SparkFiles.getRootDirectory())
    return spark.sparkContext.getCheckpointDir()
