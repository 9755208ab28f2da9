"""Streaming join of anomaly log entries to the readings that triggered them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from fenceline.functions.times import seconds_between
from fenceline.operators.skew import salted_join
from fenceline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.streaming.job import Batch, HistoryTable, StreamJob

MATCHES = schema(id=LONG, reading_id=LONG, matches=LONG, delay_seconds=DOUBLE)
_JOIN_KEYS = ["machine_id", "sent_time"]
_EVENT_SCHEMA = schema(
    machine_id=TEXT,
    sent_time=TIMESTAMP_NTZ,
    id=LONG,
    created_at=TIMESTAMP_NTZ,
    reading_id=LONG,
)


def union_anomalies_and_readings(
    anomalies: DataFrame, readings: DataFrame
) -> DataFrame:
    """Union both streams as input for `DetectionMatcher`. Anomalies have an `id` and readings a `reading_id`."""
    anomaly_events = anomalies.select(*_JOIN_KEYS, "id", "created_at")
    return anomaly_events.unionByName(
        readings.select(*_JOIN_KEYS, col("id").alias("reading_id")),
        allowMissingColumns=True,
    )


class DetectionMatcher(StreamJob):
    """Matches anomalies to readings by machine and time, and stores the result and detection latency in `matches`.

    Either stream may lag the other by any amount. Readings are aggregated before the join, because a stream-stream
    join would produce every anomaly-reading pair for a burst within one second.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.matches = UpsertTable(folder / "matches", MATCHES, ["id"])
        self.history = HistoryTable(
            folder / "seen", _EVENT_SCHEMA, "machine_id", "sent_time"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Drop rows with a null join key."""
        return stream.dropna(subset=_JOIN_KEYS)

    def process(self, batch: Batch) -> None:
        """Recompute and upsert the matches for the join keys in this batch."""
        new_events, history_events = self.history.add(batch)
        reading_counts = (
            history_events.select(*_JOIN_KEYS, "reading_id")
            .unionByName(
                new_events.select(*_JOIN_KEYS, lit(True).alias("touched")),
                allowMissingColumns=True,
            )
            .groupBy(*_JOIN_KEYS)
            .agg(
                F.min("reading_id").alias("lowest"),
                count("reading_id").alias("matches"),
                bool_or("touched").alias("touched"),
            )
            .filter(col("touched") & (col("matches") > 0))
        )
        matched = salted_join(
            history_events.filter(col("id").isNotNull()), reading_counts, _JOIN_KEYS
        )
        match_columns = {
            "reading_id": col("lowest"),
            "delay_seconds": seconds_between("sent_time", "created_at"),
        }
        self.matches.upsert(matched.withColumns(match_columns), batch.number)
