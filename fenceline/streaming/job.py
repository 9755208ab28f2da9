"""Shared streaming infrastructure: query startup, checkpoint recovery and state across micro-batches."""

import logging
from abc import ABC, abstractmethod
from datetime import timedelta
from time import sleep
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fenceline.schemas import INT, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import DatePartitionedTable, VersionedTable

# Exceptions raised by failed Spark jobs or file operations, and the delay in seconds before each batch retry.
SPARK_FAILURES = (PySparkException, Py4JJavaError)
_RETRY_DELAYS = (1, 2)

_HISTORY_BUCKETS = 4096

_log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """A micro-batch. Its batch ID (`number`) and load ID (`load`) are stable when Spark replays it after a failure."""

    rows: DataFrame
    number: int
    load: str


class StreamJob(ABC):
    """A streaming query that checkpoints to `folder` and resumes from that checkpoint.

    Spark delivers each micro-batch at least once. Every write in `process` is idempotent, keyed by batch ID or load ID,
    so no data is lost or duplicated. A batch whose write fails is attempted up to three times.
    """

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, where filters are pushed down to the source."""
        return stream_df

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Process one micro-batch of the prepared stream and write the results."""

    def start(
        self, stream_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Trigger every `interval` until stopped. Without an interval, process the available input and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").path)
            .foreachBatch(self._deliver)
        )
        if interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{interval.total_seconds()} seconds"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, blocking until the query finishes."""
        self.start(stream_df).awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts and distinguishes jobs that write to the same table.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The micro-batch carries no query id, so its writes could be mistaken for another's."
            )
        batch = Batch(batch_df, batch_id, f"{query_id}-{batch_id}")
        for retry_delay in (*_RETRY_DELAYS, None):
            try:
                return self.process(batch)
            except SPARK_FAILURES:
                # Stopping a query also fails its running batch, which should not be retried.
                query = self.folder.spark.streams.get(query_id)
                if retry_delay is None or query is None or not query.isActive:
                    raise
                _log.exception("Batch %s failed, and is tried again.", batch_id)
                sleep(retry_delay)


class StateTable:
    """A table that persists state between micro-batches.

    Keyed state functions would send all rows for a hot key through one task. Keeping state in a table lets each batch
    be combined with it using regular aggregations and joins, which spread hot keys across tasks.
    """

    def __init__(self, folder: Folder, table_schema: StructType) -> None:
        self._versions = VersionedTable(folder, table_schema)
        self._written: list[int] = []

    def seed(self, state_df: DataFrame) -> None:
        """Set the initial state for the first batch."""
        self._versions.publish(state_df, 0)

    def recall(self, batch: Batch) -> DataFrame:
        """Read the state saved by the previous batch."""
        location = self._versions.location(batch.number)
        if batch.number > 0 and not location.exists():
            raise FileNotFoundError(
                f"Batch {batch.number} cannot go on without its memory at {location.path}."
            )
        return self._versions.read(batch.number)

    def keep(self, state_df: DataFrame, batch: Batch) -> None:
        """Save `state_df` for the next batch, and delete versions from this run that retries no longer need."""
        if self._versions.publish(state_df, batch.number + 1):
            self._written.append(batch.number + 1)
        while self._written and self._written[0] < batch.number:
            self._versions.location(self._written.pop(0)).discard()


class HistoryTable:
    """The full history of a stream, for results that arbitrarily late data can still change.

    This state never expires, so it is stored as a table on disk rather than in the executors' state stores. Files
    are sorted by a hash bucket of `key`, so a batch reads only the affected date partitions and buckets.
    """

    def __init__(
        self,
        folder: Folder,
        table_schema: StructType,
        key: str,
        time: str,
        reach: timedelta = timedelta(),
    ) -> None:
        self._table = DatePartitionedTable(
            folder, schema(table_schema, bucket=INT), time
        )
        self._key = key
        self._reach = reach

    def add(self, batch: Batch) -> tuple[DataFrame, DataFrame]:
        """Append the batch. Return its rows and a superset of stored rows with the same key within `reach` of them."""
        bucketed_df = batch.rows.withColumn(
            "bucket", pmod(F.hash(self._key), lit(_HISTORY_BUCKETS))
        )
        self._table.append(
            bucketed_df, batch.load, sorted_by=["bucket", self._table.dated_by]
        )
        batch_df = self._table.read_load(batch.load)
        buckets = batch_df.agg(collect_set("bucket")).first()[0]
        # Use a SQL expression because `Column.isin` would make one JVM call per value.
        bucket_filter = (
            expr(f"bucket IN ({', '.join(map(str, buckets))})")
            if buckets
            else lit(False)
        )
        return batch_df.drop("bucket"), self._table.read_near(
            batch_df, self._reach
        ).filter(bucket_filter).drop("bucket")


def latest(df: DataFrame, time: str) -> Column:
    """Return the maximum `time` in `df` as a scalar subquery, for use as the stream's current event time."""
    return df.agg(F.max(time)).scalar()
