"""Streaming rate calculation for counter metrics."""

from pyspark.sql import DataFrame

from fenceline.functions.labels import is_counter
from fenceline.functions.times import ceil_window_index, window_start_time, to_micros
from fenceline.operators.series import RATE_WINDOW, counter_rates, to_points
from fenceline.schemas import DOUBLE, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.streaming.job import Batch, HistoryTable, StreamJob

RATES = schema(metric_name=TEXT, series=TEXT, time=TIMESTAMP_NTZ, rate=DOUBLE)
_POINTS = schema(metric_name=TEXT, series=TEXT, sample_time=TIMESTAMP_NTZ, value=DOUBLE)
_MINUTE_KEYS = ["metric_name", "series", "time"]


class CounterRates(StreamJob):
    """Maintains a table of one-minute `rates` per counter series, updating them for arbitrarily late samples."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.rates = UpsertTable(folder / "rates", RATES, _MINUTE_KEYS)
        self.history = HistoryTable(
            folder / "seen", _POINTS, "series", "sample_time", reach=RATE_WINDOW
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to counter samples with finite values."""
        return to_points(stream.filter(is_counter()))

    def process(self, batch: Batch) -> None:
        """Recompute and upsert the rates of the windows that contain a sample from this batch."""
        new_samples, history_samples = self.history.add(batch)
        affected_windows = new_samples.withColumn(
            "time",
            window_start_time(
                ceil_window_index(to_micros("sample_time"), RATE_WINDOW), RATE_WINDOW
            ),
        )
        rates = counter_rates(history_samples, step=RATE_WINDOW)
        self.rates.upsert(
            rates.join(
                affected_windows.select(*_MINUTE_KEYS).distinct(),
                _MINUTE_KEYS,
                "left_semi",
            ),
            batch.number,
        )
