"""Sessionize a stream of anomalies into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fenceline.functions.times import MINUTE
from fenceline.operators.ranges import IQR
from fenceline.operators.runs import sessionize, events_to_spans
from fenceline.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, StateTable, StreamJob, latest

INCIDENTS = schema(
    machine_id=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    anomalies=LONG,
    iqr_anomalies=LONG,
    any_temp=BOOLEAN,
    any_hum=BOOLEAN,
)
_AGGREGATIONS = {
    "anomalies": F.sum,
    "iqr_anomalies": F.sum,
    "any_temp": F.max,
    "any_hum": F.max,
}


class IncidentTracker(StreamJob):
    """Maintains `incidents`: per-machine sessions of anomalies from any method, closed after an `inactivity_gap`.

    Open incidents are included and upserted as they grow. Spark's session windows would only emit them once closed.
    The input stream must be ordered by `created_at`.
    """

    def __init__(self, folder: Folder, inactivity_gap: timedelta = 15 * MINUTE) -> None:
        super().__init__(folder)
        self.quiet = inactivity_gap
        self.incidents = UpsertTable(
            folder / "incidents", INCIDENTS, ["machine_id", "started_at"]
        )
        self.memory = StateTable(folder / "open", INCIDENTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each anomaly to a single-event incident."""
        return events_to_spans(
            stream_df.dropna(subset=["machine_id", "created_at"]), "created_at"
        ).select(
            "machine_id",
            "started_at",
            "ended_at",
            lit(1).alias("anomalies"),
            col("method").eqNullSafe(IQR).cast("int").alias("iqr_anomalies"),
            col("temp_anomaly").eqNullSafe(True).alias("any_temp"),
            col("hum_anomaly").eqNullSafe(True).alias("any_hum"),
        )

    def process(self, batch: Batch) -> None:
        """Merge the batch with the open incidents, and save those that are still open as state."""
        spans_df = batch.rows.unionByName(self.memory.recall(batch))
        with cached(
            sessionize(spans_df, ["machine_id"], self.quiet, _AGGREGATIONS)
        ) as incidents_df:
            self.incidents.upsert(incidents_df, batch.number)
            self.memory.keep(
                incidents_df.filter(
                    latest(incidents_df, "ended_at") - col("ended_at") <= self.quiet
                ),
                batch,
            )
