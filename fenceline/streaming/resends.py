"""Deduplication of resent messages, so that they are not stored and scored twice."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fenceline.functions.times import HOUR
from fenceline.operators.runs import sessionize, events_to_spans
from fenceline.schemas import BYTES, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.topics import Topic
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, StateTable, StreamJob, latest

_DEDUP_KEYS = ["msg_key", "msg_value"]
_LAST_SEEN = schema(msg_key=BYTES, msg_value=BYTES, logged_at=TIMESTAMP_NTZ)


class MessageDeduplicator(StreamJob):
    """Forwards a message to `output_topic` unless the same key and value were seen within the preceding `horizon`.

    A dropped duplicate also resets the horizon, which `dropDuplicatesWithinWatermark` does not support. The stream
    must be ordered by `logged_at`.
    """

    def __init__(
        self, output_topic: Topic, folder: Folder, horizon: timedelta = HOUR
    ) -> None:
        super().__init__(folder)
        self.clean = output_topic
        self.horizon = horizon
        self.memory = StateTable(folder / "last_copies", _LAST_SEEN)

    def process(self, batch: Batch) -> None:
        """Sessionize identical messages and forward the first of each session that starts in this batch."""
        messages = batch.rows.unionByName(
            self.memory.recall(batch), allowMissingColumns=True
        )
        # State rows have a null message_id, so they sort before new messages with the same timestamp.
        with_sort_key = messages.withColumn(
            "first", struct("logged_at", "message_id", "partition_no")
        )
        with cached(
            sessionize(
                events_to_spans(with_sort_key, "logged_at"),
                _DEDUP_KEYS,
                self.horizon,
                {"first": F.min},
            )
        ) as sessions:
            self.clean.append(
                sessions.select(*_DEDUP_KEYS, "first.*").filter(
                    col("message_id").isNotNull()
                ),
                batch.load,
            )
            is_within_horizon = (
                latest(sessions, "ended_at") - col("ended_at") <= self.horizon
            )
            self.memory.keep(
                sessions.filter(is_within_horizon).withColumnRenamed(
                    "ended_at", "logged_at"
                ),
                batch,
            )
