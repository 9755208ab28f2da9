"""Streaming window aggregates per machine, and a side table for readings with excessive clock skew."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, timestamp_micros, unix_micros, window

from fenceline.functions.measures import finite
from fenceline.functions.times import HOUR, MINUTE, from_micros, to_micros
from fenceline.operators.decoding import decode
from fenceline.schemas import DOUBLE, LONG, READINGS, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import AppendTable, UpsertTable
from fenceline.streaming.job import Batch, StreamJob

WINDOW_SUMMARIES = schema(
    machine_id=TEXT,
    window_start=TIMESTAMP_NTZ,
    readings=LONG,
    mean_temp=DOUBLE,
    max_temp=DOUBLE,
    mean_humidity=DOUBLE,
    max_humidity=DOUBLE,
)
CLOCK_TOLERANCE = HOUR


def _is_timely(tolerance: timedelta) -> Column:
    return F.abs(col("sent_time") - col("logged_at")) <= tolerance


class WindowSummaries(StreamJob):
    """Maintains tumbling-window `summaries` of the readings sent within `tolerance` of their broker timestamp.

    The table also includes open windows. The stream must be ordered by `logged_at`.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        width: timedelta = 5 * MINUTE,
        tolerance: timedelta = CLOCK_TOLERANCE,
    ) -> None:
        super().__init__(folder)
        self.width = width
        self.tolerance = tolerance
        self.summaries = UpsertTable(
            folder / "summaries", WINDOW_SUMMARIES, ["machine_id", "window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate the readings within tolerance by machine and window.

        These readings lag earlier ones by at most twice the tolerance, so the watermark never drops them.
        """
        return (
            decode(stream)
            .filter(_is_timely(self.tolerance))
            .withColumn("event_time", timestamp_micros(to_micros("sent_time")))
            .withWatermark(
                "event_time", f"{2 * self.tolerance.total_seconds()} seconds"
            )
            .groupBy(
                "machine_id",
                window("event_time", f"{self.width.total_seconds()} seconds"),
            )
            .agg(
                count("*").alias("readings"),
                avg(finite("temperature")).alias("mean_temp"),
                F.max(finite("temperature")).alias("max_temp"),
                avg(finite("humidity")).alias("mean_humidity"),
                F.max(finite("humidity")).alias("max_humidity"),
            )
            .withColumn("window_start", from_micros(unix_micros("window.start")))
        )

    def process(self, batch: Batch) -> None:
        """Upsert the windows that changed."""
        self.summaries.upsert(batch.rows, batch.number)


class UntimelyReadings(StreamJob):
    """Quarantines the readings that `WindowSummaries` excludes, writing them to the `untimely` table."""

    def __init__(self, folder: Folder, tolerance: timedelta = CLOCK_TOLERANCE) -> None:
        super().__init__(folder)
        self.tolerance = tolerance
        self.untimely = AppendTable(
            folder / "untimely",
            schema(READINGS, message_id=LONG, logged_at=TIMESTAMP_NTZ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to valid messages that are too late or too early."""
        return decode(stream).filter(~_is_timely(self.tolerance))

    def process(self, batch: Batch) -> None:
        """Append the batch to the side table."""
        self.untimely.append(batch.rows, batch.load)
