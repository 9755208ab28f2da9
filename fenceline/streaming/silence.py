"""Inactivity detection for machines that stop sending messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, try_validate_utf8

from fenceline.functions.times import MINUTE
from fenceline.operators.runs import sessionize, events_to_spans
from fenceline.schemas import TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, StateTable, StreamJob, latest

NOTICES = schema(sender=TEXT, silent_since=TIMESTAMP_NTZ, resumed_at=TIMESTAMP_NTZ)
_LAST_SEEN = schema(sender=TEXT, logged_at=TIMESTAMP_NTZ)


class InactivityMonitor(StreamJob):
    """Maintains a table of `notices` for senders that were inactive for longer than `timeout`.

    A notice opens as soon as other messages advance stream time past the timeout, and its `resumed_at` is set when
    the sender resumes. The stream must be ordered by `logged_at`.
    """

    def __init__(self, folder: Folder, timeout: timedelta = 30 * MINUTE) -> None:
        super().__init__(folder)
        self.patience = timeout
        self.notices = UpsertTable(
            folder / "notices", NOTICES, ["sender", "silent_since"]
        )
        self.memory = StateTable(folder / "last_seen", _LAST_SEEN)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Treat every message as a heartbeat. One without a UTF-8 key has no sender but still advances stream time."""
        return stream.select(try_validate_utf8("msg_key").alias("sender"), "logged_at")

    def process(self, batch: Batch) -> None:
        """Upsert the notices that this batch opens or closes."""
        last_seen = self.memory.recall(batch)
        sessions = sessionize(
            events_to_spans(batch.rows.union(last_seen), "logged_at"),
            ["sender"],
            self.patience,
            {},
        )
        resumed_at = lead("started_at").over(
            Window.partitionBy("sender").orderBy("started_at")
        )
        session_ends = sessions.select(
            "sender",
            col("ended_at").alias("silent_since"),
            resumed_at.alias("resumed_at"),
        )
        with cached(session_ends) as gaps:
            has_resumed = col("resumed_at").isNotNull()
            stream_time = latest(gaps, "silent_since")
            previous_stream_time = latest(last_seen, "logged_at")
            is_newly_overdue = self._overdue(stream_time) & ~self._overdue(
                previous_stream_time
            )
            self.notices.upsert(
                gaps.filter(
                    col("sender").isNotNull() & (has_resumed | is_newly_overdue)
                ),
                batch.number,
            )
            self.memory.keep(
                gaps.filter(~has_resumed).withColumnRenamed(
                    "silent_since", "logged_at"
                ),
                batch,
            )

    def _overdue(self, stream_time: Column) -> Column:
        return coalesce(stream_time - col("silent_since") > self.patience, lit(False))
