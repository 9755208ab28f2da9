"""Skew-safe window functions over groups of any size.

A standard window sends each group to one task. Here a hot group is range-partitioned into slices using sampled
boundaries, so slices stay balanced despite bursts and duplicate timestamps. The window runs within each slice, and
one summary row per slice propagates state to the other slices. Without hot groups this is a standard window.

The same sample determines the number of shuffle partitions, so the rows per task do not grow with the table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from fenceline.functions.columns import alias_columns
from fenceline.operators.reshape import compute_once
from fenceline.operators.skew import (
    GroupSizes,
    SkewSample,
    sample_if_skewed,
    materialize_lookup_table,
)
from fenceline.sources.workspace import materialize

SLICE = "_slice"
IS_HOT_KEY = "_hot"

# `monotonically_increasing_id` reserves this many ids for each partition.
_IDS_PER_PARTITION = 1 << 33

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _SlicedWindowFunction:
    """A window function decomposed into a per-slice window, slice summary, cross-slice window and combine step."""

    within: Column
    summary: Column
    across: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _add_carry(local: Column, carried: Column) -> Column:
    return local + coalesce(carried, lit(0))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`. Build it with `OrderedGroups.of`.

    Rows that tie on `order` stay in one slice, so end it with a unique column or call `merge_ties`. `tasks` is the
    number of shuffle partitions, set only when the input is too large for Spark's default.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    search_depth: int = 0
    tasks: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Estimate group sizes, then choose slice boundaries for hot groups and the number of shuffle partitions."""
        sizes = GroupSizes.of(df.select(*keys, *order), keys)
        sample = sizes.sample_if_skewed()
        groups = (
            cls(df, tuple(keys), tuple(order))
            if sample is None
            else cls.cut_by(sample, df, keys, order)
        )
        return replace(groups, tasks=sizes.tasks())

    @classmethod
    def cut_by(
        cls,
        sample: SkewSample,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "OrderedGroups":
        """Split the groups using every `stride`-th row of the sorted sample as a slice boundary."""
        # The sort range-partitions the sample, and each partition numbers its rows independently.
        ranked = sample.rows.orderBy(*keys, *order).withColumn(
            "_rank", monotonically_increasing_id() % _IDS_PER_PARTITION
        )
        boundary_rows = ranked.filter(col("_rank") % sample.stride == 0)
        boundaries = boundary_rows.groupBy(*keys).agg(
            sort_array(collect_list(struct(*order))).alias("_cuts")
        )
        return cls(
            df,
            tuple(keys),
            tuple(order),
            materialize_lookup_table(boundaries),
            (2 * sample.most_slices).bit_length(),
        )

    @property
    def is_split(self) -> bool:
        """Whether any group is split into slices."""
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The columns of `sliced()` to partition by."""
        return [*self.keys, SLICE] if self.is_split else list(self.keys)

    def sliced(self) -> DataFrame:
        """Add the `SLICE` index, which increases with the sort order, and the `IS_HOT_KEY` flag for split groups."""
        if not self.is_split:
            return self.rows.withColumns({SLICE: lit(0), IS_HOT_KEY: lit(False)})
        df = self.rows.join(self.cuts, list(self.keys), "left").withColumn(
            "_passed", lit(0)
        )
        # Binary search with one projection per step, which keeps it within whole-stage codegen.
        sort_key = struct(*self.order)
        slice_index = col("_passed")
        for bit in reversed(range(self.search_depth)):
            candidate = slice_index + (1 << bit)
            df = df.withColumn(
                "_passed",
                when(
                    try_element_at("_cuts", candidate) < sort_key, candidate
                ).otherwise(slice_index),
            )
        # Without this barrier the optimizer would expand a join key through every step, tripling its size each time.
        with_slice = compute_once(df, **{SLICE: slice_index})
        return with_slice.withColumn(IS_HOT_KEY, col("_cuts").isNotNull()).drop(
            "_cuts", "_passed"
        )

    def over(self, df: DataFrame) -> "OrderedGroups":
        """Reuse the keys, order and slice boundaries for a similarly distributed `df`, without resampling."""
        return replace(self, rows=df)

    def merge_ties(self, *aggregates: Column) -> "OrderedGroups":
        """Deduplicate by group and sort key, computing `aggregates` over the tied rows."""
        dedup_keys = [*self.keys, *self.order]

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*dedup_keys).agg(*aggregates)
                if aggregates
                else df.select(*dedup_keys).distinct()
            )

        # Groups known to be small share one shuffle with the downstream window; hot groups are pre-aggregated.
        if not self.is_split:
            return self.over(
                deduplicate(
                    self._dealt(self.rows)
                    if self.tasks
                    else self.rows.repartition(*self.keys)
                )
            )
        if not self.tasks:
            return self.over(deduplicate(self.rows))
        # Partial aggregation holds all of a task's distinct keys in memory. On large inputs, only skewed keys need it.
        sample = sample_if_skewed(self.rows.select(*dedup_keys), dedup_keys)
        if sample is None:
            return self.over(
                deduplicate(self.rows.repartition(self.tasks, *dedup_keys))
            )
        regular_df, hot_df = sample.split(self.rows, dedup_keys)
        return self.over(
            deduplicate(regular_df.repartition(self.tasks, *dedup_keys)).unionByName(
                deduplicate(hot_df)
            )
        )

    def regrouped(self, df: DataFrame, order: Sequence[str]) -> "OrderedGroups":
        """Regroup `df`, the output of a window over these groups. If any are hot, materialize and split it again."""
        if self.is_split:
            return OrderedGroups.of(materialize(df), self.keys, order)
        return replace(self, rows=df, order=tuple(order))

    def numbered(
        self, position: str = "position", size: str | None = None
    ) -> DataFrame:
        """Add the 1-based row number within each group as `position`, and optionally the group's row count as `size`."""
        slice_window, cross_slice_window = self._windows()
        window_funcs = {
            position: _SlicedWindowFunction(
                row_number().over(slice_window).cast("long"),
                F.count("*"),
                lambda count: F.sum(count).over(
                    cross_slice_window.rowsBetween(*_PRECEDING_FRAME)
                ),
                _add_carry,
            )
        }
        if size:
            window_funcs[size] = _SlicedWindowFunction(
                F.count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME)),
                F.count("*"),
                lambda count: F.sum(count).over(
                    cross_slice_window.rowsBetween(*_UNBOUNDED_FRAME)
                )
                - count,
                _add_carry,
            )
        return self._apply(window_funcs)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add `previous`, a struct of `columns` from the previous row, which is null on a group's first row."""
        return self._apply({"previous": self._neighbour(columns, lag, max_by)})

    def with_next(self, *columns: str) -> DataFrame:
        """Add `next`, a struct of `columns` from the next row, which is null on a group's last row."""
        return self._apply({"next": self._neighbour(columns, lead, min_by)})

    def with_neighbours(self, *columns: str) -> DataFrame:
        """Add both `previous` and `next`."""
        lag_func = self._neighbour(columns, lag, max_by)
        lead_func = self._neighbour(columns, lead, min_by)
        return self._apply({"previous": lag_func, "next": lead_func})

    def running_sums(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Add a cumulative sum of each named expression, including the current row. Values must not be null."""
        return self._apply(
            {
                name: self._running(expr, F.sum, _add_carry)
                for name, expr in exprs.items()
            }
        )

    def sums_both_ways(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Like `running_sums`, but add forward (`<name>_up_to`) and reverse (`<name>_from`) sums in one shuffle."""
        forward = {
            f"{name}_up_to": self._running(expr, F.sum, _add_carry)
            for name, expr in exprs.items()
        }
        reverse = {
            f"{name}_from": self._running(expr, F.sum, _add_carry, desc)
            for name, expr in exprs.items()
        }
        return self._apply(forward | reverse)

    def running_max(self, name: str, expr: Column) -> DataFrame:
        """Add the cumulative maximum of `expr`, including the current row."""
        return self._apply({name: self._running(expr, F.max, greatest)})

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition into `tasks` partitions, if set. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.tasks, *self.partition) if self.tasks else df

    def _windows(self, direction: Callable = asc) -> tuple[WindowSpec, WindowSpec]:
        slice_window = Window.partitionBy(*self.partition).orderBy(
            *map(direction, self.order)
        )
        return slice_window, Window.partitionBy(*self.keys).orderBy(direction(SLICE))

    def _neighbour(
        self, columns: Sequence[str], offset_func: Callable, boundary_agg: Callable
    ) -> _SlicedWindowFunction:
        slice_window, cross_slice_window = self._windows()
        row = struct(*columns)
        boundary_row = boundary_agg(row, struct(*self.order))
        return _SlicedWindowFunction(
            offset_func(row).over(slice_window),
            boundary_row,
            lambda summary: offset_func(summary).over(cross_slice_window),
            coalesce,
        )

    def _running(
        self,
        expr: Column,
        aggregate: Callable,
        combine: Callable,
        direction: Callable = asc,
    ) -> _SlicedWindowFunction:
        slice_window, cross_slice_window = self._windows(direction)
        return _SlicedWindowFunction(
            aggregate(expr).over(slice_window.rowsBetween(*_CUMULATIVE_FRAME)),
            aggregate(expr),
            lambda summary: aggregate(summary).over(
                cross_slice_window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine,
        )

    def _apply(self, window_funcs: Mapping[str, _SlicedWindowFunction]) -> DataFrame:
        local_cols = {name: func.within for name, func in window_funcs.items()}
        if not self.is_split:
            return self._dealt(self.rows).withColumns(local_cols)
        sliced = self.sliced()
        summary_cols = {name: func.summary for name, func in window_funcs.items()}
        carry_cols = {
            f"_carried_{name}": func.across(col(name))
            for name, func in window_funcs.items()
        }
        combined_cols = {
            name: func.combine(col(name), col(f"_carried_{name}"))
            for name, func in window_funcs.items()
        }
        summaries = (
            sliced.filter(IS_HOT_KEY)
            .groupBy(*self.partition)
            .agg(*alias_columns(summary_cols))
        )
        carry_lookup = materialize_lookup_table(
            summaries.select(*self.partition, *alias_columns(carry_cols))
        )
        joined = (
            self._dealt(sliced)
            .withColumns(local_cols)
            .join(carry_lookup, self.partition, "left")
        )
        return joined.withColumns(combined_cols).drop(SLICE, IS_HOT_KEY, *carry_cols)


def add_global_row_number(
    df: DataFrame, order: Sequence[str], size: str | None = None
) -> DataFrame:
    """Apply `OrderedGroups.numbered` to all rows as a single group, which is split into slices if it is large."""
    # Always 0. Spark would optimise a literal key away and then use a nested loop join for the slice boundaries.
    keyed = df.withColumn("_all", pmod(F.hash(*order), lit(1)))
    return OrderedGroups.of(keyed, ["_all"], order).numbered(size=size).drop("_all")
