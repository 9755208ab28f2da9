"""Change feed for sensor panels whose time range slides with stream time."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from fenceline.functions.columns import alias_columns
from fenceline.functions.measures import MEASURE_NAMES
from fenceline.functions.times import (
    SECOND,
    duration_micros,
    ceil_window_index,
    window_start_time,
    to_micros,
)
from fenceline.operators.decoding import validate_messages
from fenceline.operators.scoring import Scope, score
from fenceline.reports.panels import PANEL_SPAN
from fenceline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import UpsertTable
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, StateTable, StreamJob, latest

_COUNTS = schema(points=LONG, temp_markers=LONG, hum_markers=LONG)
_POINT = schema(sent_time=TIMESTAMP_NTZ, id=LONG, temperature=DOUBLE, humidity=DOUBLE)
_VISIBILITY_KEYS = ["machine_id", "enters", "leaves"]
_COHORTS = schema(
    _COUNTS, machine_id=TEXT, enters=LONG, leaves=LONG, logged=LONG, newest=_POINT
)

PANEL_CHANGES = schema(
    schema(machine_id=TEXT, refresh_time=TIMESTAMP_NTZ),
    _COUNTS,
    temperature=DOUBLE,
    humidity=DOUBLE,
)


class PanelChangeFeed(StreamJob):
    """Writes a snapshot of a machine's panel to `changes` at every `refresh` where a point enters or leaves it.

    A panel shows the readings logged so far with a `sent_time` between `now - span` and `now - delay`. A reading's
    visibility interval is therefore known on arrival, so the state only holds aggregates per cohort (a machine's
    readings that share an interval). Every message advances stream time, which also expires the points of inactive
    machines. The stream must be ordered by `logged_at`.
    """

    def __init__(
        self,
        folder: Folder,
        current_ranges: Callable[[], DataFrame],
        span: timedelta = PANEL_SPAN,
        delay: timedelta = timedelta(0),
        refresh: timedelta = 10 * SECOND,
        scope: Scope = Scope.GLOBAL,
    ) -> None:
        super().__init__(folder)
        self.current_ranges = current_ranges
        self.span = span
        self.delay = delay
        self.refresh = refresh
        self.scope = scope
        self.changes = UpsertTable(
            folder / "changes", PANEL_CHANGES, ["machine_id", "refresh_time"]
        )
        self.memory = StateTable(folder / "cohorts", _COHORTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Compute each reading's visibility interval in refresh ticks. Never-visible rows get a null `machine_id`."""
        sent_micros = to_micros("sent_time")
        logged_tick = ceil_window_index(to_micros("logged_at"), self.refresh)
        entry_tick = greatest(
            logged_tick,
            ceil_window_index(sent_micros + duration_micros(self.delay), self.refresh),
        )
        exit_tick = ceil_window_index(
            sent_micros + duration_micros(self.span) + 1, self.refresh
        )
        is_visible = col("reject_reason").isNull() & (entry_tick < exit_tick)
        visibility_columns = {
            "id": col("message_id"),
            "machine_id": when(is_visible, col("machine_id")),
            "logged": logged_tick,
            "enters": when(is_visible, entry_tick),
            "leaves": when(is_visible, exit_tick),
        }
        return validate_messages(stream).select(
            *alias_columns(visibility_columns), "sent_time", *MEASURE_NAMES
        )

    def process(self, batch: Batch) -> None:
        """Upsert panel changes up to this batch's latest refresh, which the next batch may still update."""
        state = self.memory.recall(batch)
        with cached(batch.rows) as new_readings, cached(
            self._cohorts(new_readings, state)
        ) as cohorts:
            tick = col("tick")
            current_tick = latest(cohorts, "logged")
            updates = _compute_panels(cohorts).filter(
                tick.between(coalesce(latest(state, "logged"), tick), current_tick)
            )
            self.changes.upsert(
                updates.withColumn(
                    "refresh_time", window_start_time(tick, self.refresh)
                ),
                batch.number,
            )
            self.memory.keep(
                cohorts.filter(
                    col("machine_id").isNull() | (col("leaves") >= current_tick)
                ),
                batch,
            )

    def _cohorts(self, new_readings: DataFrame, state: DataFrame) -> DataFrame:
        points = new_readings.select(
            *_VISIBILITY_KEYS,
            "logged",
            lit(1).alias("points"),
            struct(*_POINT.names).alias("newest"),
        )
        flags = {
            "temp_markers": col("temp_anomaly").cast("int"),
            "hum_markers": col("hum_anomaly").cast("int"),
        }
        markers = score(new_readings, self.current_ranges(), self.scope).select(
            *_VISIBILITY_KEYS, *alias_columns(flags)
        )
        sums = {name: coalesce(F.sum(name), lit(0)) for name in _COUNTS.names}
        return (
            state.unionByName(points, allowMissingColumns=True)
            .unionByName(markers, allowMissingColumns=True)
            .groupBy(*_VISIBILITY_KEYS)
            .agg(
                *alias_columns(sums),
                F.max("logged").alias("logged"),
                F.max("newest").alias("newest"),
            )
        )


def _compute_panels(cohorts: DataFrame) -> DataFrame:
    """Return a snapshot of each machine's panel at every `tick` where one of its cohorts enters or leaves."""

    def make_event(tick_column: str, sign: int) -> Column:
        return struct(col(tick_column).alias("tick"), lit(sign).alias("sign"))

    events = cohorts.dropna(subset="machine_id").select(
        "*", inline(array(make_event("enters", 1), make_event("leaves", -1)))
    )
    deltas = events.groupBy("machine_id", "tick").agg(
        *(F.sum(col(name) * col("sign")).alias(name) for name in _COUNTS.names),
        F.max(when(col("sign") > 0, col("newest"))).alias("newest"),
    )
    # Each machine has at most one row per refresh, so window partitions stay small regardless of reading volume.
    cumulative_window = Window.partitionBy("machine_id").orderBy("tick")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _COUNTS.names}
    )
    # The latest point expires last, so it is visible whenever the panel is non-empty.
    latest_point = when(col("points") > 0, F.max("newest").over(cumulative_window))
    return running_totals.withColumns(
        {name: latest_point[name] for name in MEASURE_NAMES}
    )
