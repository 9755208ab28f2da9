"""Detection of runs of consecutive rows (gaps and islands), and gap-based sessionization."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from fenceline.functions.times import window_index
from fenceline.operators.ordered import OrderedGroups

# Maps each column to an aggregate function that can also merge its own partial results: sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]


def assign_run_ids(
    groups: OrderedGroups,
    columns: Sequence[str],
    breaks: Callable[[Column, Column], Column],
    keep: Column,
) -> DataFrame:
    """Return the rows matching `keep`, each with its `run` number within the group.

    `breaks` takes two adjacent rows, as structs of `columns`, and returns whether a run ends between them. Each row
    gets `opens` and `closes` flags marking run boundaries, plus the `next` row. The `keep` predicate can reference
    these columns. If it selects any row of a run, it must also select that run's first row.
    """
    row = struct(*columns)
    prev_row = col("previous")
    next_row = col("next")
    flagged = groups.with_neighbours(*columns).withColumns(
        {
            "opens": prev_row.isNull() | breaks(prev_row, row),
            "closes": next_row.isNull() | breaks(row, next_row),
        }
    )
    filtered_groups = groups.regrouped(
        flagged.filter(keep).drop("previous"), groups.order
    )
    return filtered_groups.running_sums({"run": col("opens").cast("int")})


def run_aggregates() -> list[Column]:
    """Return aggregate expressions for a run's `first_id`, `started_at`, `ended_at` and `readings` count."""
    return [
        F.max(when(col("opens"), col("id"))).alias("first_id"),
        F.min("sent_time").alias("started_at"),
        F.max("sent_time").alias("ended_at"),
        count("*").alias("readings"),
    ]


def events_to_spans(events: DataFrame, time_col: str) -> DataFrame:
    """Convert events to zero-length spans at `time_col`, as input for `sessionize`."""
    return events.withColumns(
        {"started_at": col(time_col), "ended_at": col(time_col)}
    ).drop(time_col)


def sessionize(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, aggregations: Aggregations
) -> DataFrame:
    """Merge each key's spans (`started_at` to `ended_at`) into sessions wherever they are at most `gap` apart.

    A span is a single event or a previously computed session. Spans that start in the same tumbling window of length
    `gap` always share a session, so they are pre-aggregated before the shuffle. The remaining rows per key are bounded
    by the time range, regardless of the event count.
    """
    agg_exprs = [
        agg(name).alias(name)
        for name, agg in {
            "started_at": F.min,
            "ended_at": F.max,
            **aggregations,
        }.items()
    ]
    partial_sessions = spans.groupBy(
        *keys, window_index("started_at", gap).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "_opens", col("started_at") - prev_max_end > gap
    )
    with_session_id = flagged.withColumn("_session", count_if("_opens").over(window))
    return with_session_id.groupBy(*keys, "_session").agg(*agg_exprs).drop("_session")
