"""Monitor consumer lag for sustained backlogs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fenceline.functions.labels import CONSUMER_LAG, is_metric
from fenceline.functions.times import MINUTE
from fenceline.operators.ordered import OrderedGroups
from fenceline.operators.runs import assign_run_ids
from fenceline.operators.series import GAUGE_LOOKBACK, to_points
from fenceline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, StateTable, StreamJob, latest

BACKLOGS = schema(
    series=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    samples=LONG,
    peak_lag=DOUBLE,
)


class LagMonitor(StreamJob):
    """Maintains `backlogs`: open and closed runs of lag above `threshold` that last at least `min_duration`.

    A gap of more than five minutes between samples ends a run. The input stream must be ordered by `sample_time`.
    """

    def __init__(
        self,
        folder: Folder,
        threshold: float = 1000,
        min_duration: timedelta = 2 * MINUTE,
    ) -> None:
        super().__init__(folder)
        self.threshold = threshold
        self.lasting = min_duration
        self.backlogs = UpsertTable(
            folder / "backlogs", BACKLOGS, ["series", "started_at"]
        )
        self.memory = StateTable(folder / "recent_runs", BACKLOGS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each lag sample to a single-sample run."""
        return to_points(stream_df.filter(is_metric(CONSUMER_LAG))).select(
            "series",
            col("sample_time").alias("started_at"),
            col("sample_time").alias("ended_at"),
            lit(1).alias("samples"),
            col("value").alias("peak_lag"),
        )

    def process(self, batch: Batch) -> None:
        """Merge the batch with the runs in state, and retain those that can still be extended or end a backlog."""
        with cached(
            self._join_up(batch.rows.unionByName(self.memory.recall(batch)))
        ) as runs_df:
            is_sustained = col("ended_at") - col("started_at") >= self.lasting
            self.backlogs.upsert(
                runs_df.filter((col("peak_lag") > self.threshold) & is_sustained),
                batch.number,
            )
            self.memory.keep(
                runs_df.filter(
                    latest(runs_df, "ended_at") - col("ended_at") <= GAUGE_LOOKBACK
                ),
                batch,
            )

    def _join_up(self, partial_runs_df: DataFrame) -> DataFrame:
        """Merge partial runs into backlogs, also keeping the first sample of each run at or below the threshold.

        That sample ends a backlog unless a duplicate raises its lag above the threshold. A run restored from state is
        ordered by its last sample's timestamp, so duplicates of that sample are merged into it.
        """
        start = F.min("started_at").alias("started_at")
        peak = F.max("peak_lag").alias("peak_lag")
        ordered_groups = OrderedGroups.of(partial_runs_df, ["series"], ["ended_at"])
        runs_df = assign_run_ids(
            ordered_groups.merge_ties(start, F.max("samples").alias("samples"), peak),
            ["ended_at", "peak_lag"],
            self._breaks,
            keep=(col("peak_lag") > self.threshold) | col("opens"),
        )
        end = F.max("ended_at").alias("ended_at")
        sample_count = F.sum("samples").alias("samples")
        return runs_df.groupBy("series", "run").agg(start, end, sample_count, peak)

    def _breaks(self, previous: Column, current: Column) -> Column:
        crosses_threshold = (previous["peak_lag"] > self.threshold) != (
            current["peak_lag"] > self.threshold
        )
        return crosses_threshold | (
            current["ended_at"] - previous["ended_at"] > GAUGE_LOOKBACK
        )
