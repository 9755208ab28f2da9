"""Rolling ranges over the trailing day, updated incrementally from a stream of readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from fenceline.functions.times import HOUR, window_index, window_start_time
from fenceline.operators.ranges import DEFAULT_RULES, RangeRules
from fenceline.operators.reshape import drop_null_sent_time
from fenceline.operators.rolling import rolling_ranges
from fenceline.operators.skew import lookup
from fenceline.schemas import BOUNDS, LONG, READINGS, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, HistoryTable, StreamJob

WINDOW_RANGES = schema(
    schema(machine_id=TEXT, window_end=TIMESTAMP_NTZ, method=TEXT, readings=LONG),
    BOUNDS,
)
_WINDOW_KEYS = ["machine_id", "window_end"]


class RollingRanges(StreamJob):
    """Maintains per-machine `ranges` over a lookback window that slides by `step`, accepting arbitrarily late data.

    Each reading is stored once, whereas Spark's sliding window state would hold a copy per overlapping window.
    """

    def __init__(
        self, folder: Folder, step: timedelta = HOUR, rules: RangeRules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder)
        self.step = step
        self.rules = rules
        self.ranges = UpsertTable(
            folder / "ranges", WINDOW_RANGES, [*_WINDOW_KEYS, "method"]
        )
        self.history = HistoryTable(
            folder / "seen", READINGS, "machine_id", "sent_time", reach=rules.lookback
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Drop readings with a null `sent_time`."""
        return drop_null_sent_time(stream)

    def process(self, batch: Batch) -> None:
        """Refit the windows this batch affects, using history within one lookback of each machine's new readings."""
        new_readings, history_readings = self.history.add(batch)
        slot = window_index("sent_time", self.step)
        lookback_slots = self.rules.lookback // self.step
        with cached(
            new_readings.select("machine_id", slot.alias("slot")).distinct()
        ) as batch_slots:
            slot_bounds = batch_slots.groupBy("machine_id").agg(
                F.min("slot").alias("first"), F.max("slot").alias("last")
            )
            is_within_lookback = slot.between(
                col("first") - lookback_slots, col("last") + lookback_slots
            )
            fit_input = (
                lookup(history_readings, slot_bounds, ["machine_id"])
                .filter(is_within_lookback)
                .select(*history_readings.columns)
            )
            ranges = rolling_ranges(fit_input, self.step, self.rules).withColumnRenamed(
                "refresh_time", "window_end"
            )
            end_slots = sequence(col("slot") + 1, col("slot") + lookback_slots)
            affected_windows = batch_slots.withColumn(
                "end", explode(end_slots)
            ).withColumn("window_end", window_start_time("end", self.step))
            self.ranges.upsert(
                ranges.join(
                    affected_windows.select(*_WINDOW_KEYS).distinct(),
                    _WINDOW_KEYS,
                    "left_semi",
                ),
                batch.number,
            )
