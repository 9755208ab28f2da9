"""Per-key throttling: emit the first event, then each event at least one cooldown after the last emitted one.

Every decision depends on the previous one, so neither `lag` nor tumbling or session windows can express it. Regular
keys are scanned sequentially. A hot key is never shuffled to a single task; see `_select_hot_key_ids`.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lead, lit, pmod, row_number

from fenceline.functions.times import floor_div, duration_micros, to_micros
from fenceline.operators.skew import lookup, sample_if_skewed
from fenceline.schemas import BOOLEAN, LONG, schema
from fenceline.settings import get_slice_rows
from fenceline.sources.workspace import materialize

# Small enough for Spark to apply the limit before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_PROBE_ROWS = 512

_OUTLINE_CELLS = 512

# Blocks scanned per key and iteration, which caps a task's input at about a million probe and bucket rows.
_WALK_BLOCKS = 1000


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    cooldown: timedelta | Column,
    tie_break: str = "id",
) -> DataFrame:
    """Throttle events per key, ordered by `time` and then by `tie_break`, a numeric column unique within the key.

    An event exactly `cooldown` later is emitted, and suppressed events do not extend the cooldown. If `cooldown` is a
    column, it is in microseconds and must be constant within a key. Keys and times must not be null.
    """
    if isinstance(cooldown, timedelta):
        if cooldown <= timedelta(0):
            return events
        cooldown = lit(duration_micros(cooldown))
    prepared = events.withColumns(
        {"_at": to_micros(time), "_id": col(tie_break), "_wait": cooldown.cast("long")}
    )
    sample = sample_if_skewed(events, keys)
    if sample is None:
        return _scan_in_order(prepared, keys).select(*events.columns)
    regular_df, hot_df = sample.split(prepared, keys)
    hot_df = materialize(hot_df)
    throttled_hot_df = hot_df.join(
        _select_hot_key_ids(hot_df, keys), [*keys, "_id"], "left_semi"
    )
    return (
        _scan_in_order(regular_df, keys)
        .select(*events.columns)
        .union(throttled_hot_df.select(*events.columns))
    )


def _scan_in_order(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    @arrow_udf(BOOLEAN)
    def should_emit(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cooldown_end = 0
        for batch in batches:
            is_first, times, cooldowns = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            emit_mask = np.zeros(len(times), bool)
            for start, end in pairwise(
                [0, *np.flatnonzero(is_first[1:]) + 1, len(times)]
            ):
                key_times = times[start:end]
                cooldown_end = times[start] if is_first[start] else cooldown_end
                while (index := start + key_times.searchsorted(cooldown_end)) < end:
                    emit_mask[index], cooldown_end = (
                        True,
                        times[index] + cooldowns[index],
                    )
            yield pa.array(emit_mask)

    is_first_row = (
        row_number().over(Window.partitionBy(*keys).orderBy("_at", "_id")) == 1
    )
    ordered = (
        events.repartition(*keys)
        .withColumn("_first", is_first_row)
        .sortWithinPartitions(*keys, "_at", "_id")
    )
    # The UDF keeps state across rows, so the optimizer must neither move it nor drop the sort.
    return ordered.withColumn(
        "_passes", should_emit.asNondeterministic()("_first", "_at", "_wait")
    ).where("_passes")


def _select_hot_key_ids(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact event ids to emit for hot keys, using iterative probing.

    Only the first event per timestamp can be emitted. Time is divided into blocks one cooldown long, so each block
    emits at most one event. For a key's next open blocks, a probe fetches the first few timestamps from the estimated
    cooldown end, wrapping around at the end of the block. Scanning them either resolves a block or refines its
    estimate, and the leading resolved blocks are closed. Every probe closes at least one block. Min/max event times
    per bucket make the estimates accurate enough that one or two probes usually close all the blocks they cover.
    """
    probe_limit = min(_PROBE_ROWS, get_slice_rows(events.sparkSession))
    block_keys = [*keys, "_block"]
    event_time = col("_at")
    cooldown = col("_wait")
    deduplicated = events.groupBy(*keys, event_time, cooldown).agg(
        F.min("_id").alias("_id")
    )
    deduplicated = materialize(
        deduplicated.withColumn("_block", floor_div(event_time, cooldown))
    )
    buckets = deduplicated.groupBy(
        *block_keys,
        floor(pmod(event_time, cooldown) / cooldown * _OUTLINE_CELLS).alias("_cell"),
    )
    bucket_ranges = materialize(buckets.agg(F.min(event_time), F.max(event_time))).toDF(
        *block_keys, "_cell", "_first", "_last"
    )
    result_schema = schema(
        deduplicated.select(*block_keys).schema,
        _guess=LONG,
        _id=LONG,
        _passes=BOOLEAN,
        _closed=BOOLEAN,
    )

    window = Window.partitionBy(*keys).orderBy("_block")
    block_flags = {
        "_next": row_number().over(window) <= _WALK_BLOCKS,
        "_final": lead("_block").over(window).isNull(),
    }
    open_blocks = bucket_ranges.groupBy(*block_keys).agg(
        F.min("_first").alias("_guess")
    )
    emitted_dfs = []
    while True:
        open_blocks = materialize(open_blocks.withColumns(block_flags))
        if emitted_dfs and open_blocks.isEmpty():
            return reduce(DataFrame.union, emitted_dfs)
        next_blocks = open_blocks.where("_next")
        probe = (
            lookup(deduplicated, next_blocks, block_keys, row_id="_id")
            .withColumn("_offset", pmod(event_time - col("_guess"), cooldown))
            .withColumn(
                "_rank",
                row_number().over(
                    Window.partitionBy(*block_keys).orderBy("_offset", "_id")
                ),
            )
            .where(col("_rank") <= probe_limit)
        )
        next_ranges = bucket_ranges.join(next_blocks, block_keys, "left_semi").toDF(
            *bucket_ranges.columns
        )
        cogrouped = probe.groupBy(*keys).cogroup(next_ranges.groupBy(*keys))
        results = materialize(
            cogrouped.applyInPandas(
                lambda probe_pdf, ranges_pdf: _scan_blocks(
                    probe_pdf, ranges_pdf, keys, probe_limit
                ),
                result_schema,
            )
        )
        emitted_dfs.append(
            results.where(col("_closed") & col("_passes")).select(*keys, "_id")
        )
        retry_blocks = results.where(~col("_closed"))
        pending_blocks = open_blocks.where(~col("_next"))
        open_blocks = retry_blocks.select(*block_keys, "_guess").union(
            pending_blocks.select(*block_keys, "_guess")
        )


def _scan_blocks(
    probe: pd.DataFrame,
    bucket_ranges: pd.DataFrame,
    keys: Sequence[str],
    probe_limit: int,
) -> pd.DataFrame:
    """Apply one key's cooldown to a batch of blocks, estimating wherever the probe does not cover the cooldown end.

    The first block's estimate is exact. To preserve that for the next batch, the last block stays open if more follow.
    """
    probe = probe.sort_values(["_block", "_rank"])
    ids, times, offsets, estimates = (
        probe[name].to_numpy() for name in ("_id", "_at", "_offset", "_guess")
    )
    min_times = np.sort(bucket_ranges["_first"])
    max_times = np.sort(bucket_ranges["_last"])
    cooldown = probe["_wait"].iat[0]
    cooldown_end = estimates[0]
    is_closed = True
    records = []
    for block, start, size in zip(
        *np.unique(probe["_block"], return_index=True, return_counts=True)
    ):
        cooldown_end = max(cooldown_end, block * cooldown)
        block_end = (block + 1) * cooldown
        position = np.searchsorted(
            offsets[start : start + size], (cooldown_end - estimates[start]) % cooldown
        )
        next_index = start + position % size
        is_resolved = position < size or size < probe_limit
        if is_resolved:
            next_time = times[next_index]
        else:
            next_time = (
                max(cooldown_end, min_times[np.searchsorted(max_times, cooldown_end)])
                if cooldown_end <= max_times[-1]
                else block_end
            )
        should_emit = cooldown_end <= next_time < block_end
        is_closed = (
            is_closed
            and is_resolved
            and (start + size < len(probe) or probe["_final"].iat[-1])
        )
        records.append((block, cooldown_end, ids[next_index], should_emit, is_closed))
        if should_emit:
            cooldown_end = next_time + cooldown
    results = pd.DataFrame(
        records, columns=["_block", "_guess", "_id", "_passes", "_closed"]
    )
    return results.assign(**{key: probe[key].iat[0] for key in keys})
