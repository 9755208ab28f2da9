"""Streaming table of each machine's current status."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when

from fenceline.functions.measures import MEASURE_NAMES
from fenceline.operators.decoding import decode
from fenceline.operators.ranges import QUANTILE
from fenceline.operators.scoring import flag_measures, is_anomaly
from fenceline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.streaming.job import Batch, StreamJob

STATUS = schema(
    machine_id=TEXT,
    readings=LONG,
    message_id=LONG,
    sent_time=TIMESTAMP_NTZ,
    temperature=DOUBLE,
    humidity=DOUBLE,
    status=TEXT,
)


class MachineStatusTracker(StreamJob):
    """Maintains each machine's latest reading in `board`, scored against `current_ranges` as of its last message.

    Messages may arrive out of order.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        current_ranges: Callable[[], DataFrame],
        method: str = QUANTILE,
    ) -> None:
        super().__init__(folder)
        self.current_ranges = current_ranges
        self.method = method
        self.board = UpsertTable(folder / "board", STATUS, ["machine_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Track the latest reading, capping its sort time at `logged_at` so that clock skew cannot block updates."""
        sortable_reading = struct(
            least("sent_time", "logged_at").alias("dated"),
            "message_id",
            "sent_time",
            *MEASURE_NAMES
        )
        return (
            decode(stream)
            .groupBy("machine_id")
            .agg(count("*").alias("readings"), F.max(sortable_reading).alias("newest"))
            .select("machine_id", "readings", "newest.*")
        )

    def process(self, batch: Batch) -> None:
        """Upsert the status of each machine in this batch. Both sides of the join have one row per machine."""
        ranges = self.current_ranges().filter(col("method") == self.method)
        status = (
            when(col("method").isNull(), "no_range")
            .when(is_anomaly(), "anomalous")
            .otherwise("normal")
        )
        scored = flag_measures(batch.rows.join(ranges, "machine_id", "left"))
        self.board.upsert(scored.withColumn("status", status), batch.number)
