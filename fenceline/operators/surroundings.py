"""Sum readings over time windows before and after each event, without a range join."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from fenceline.functions.columns import alias_columns
from fenceline.functions.times import floor_div, duration_micros, to_micros
from fenceline.operators.ordered import OrderedGroups
from fenceline.operators.reshape import drop_null_sent_time

_FORWARD, _BACKWARD = 1, -1


def sum_before_and_after(
    events: DataFrame,
    readings: DataFrame,
    duration: timedelta,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """For each event `id`, sum `metrics` over its machine's readings as `<metric>_before` and `<metric>_after`.

    For an event with `sent_time` t, before is [t - duration, t) and after is (t, t + duration]. Nulls count as 0.

    Time is bucketed into blocks of length `duration`, so each window is a suffix of one block plus a prefix of the
    next. Forward and backward running sums give every block's prefix and suffix sums, and each event looks up four.
    The cost is linear regardless of reading density. Since nothing is subtracted, an extreme value outside a window
    cannot cause precision loss in its sum.
    """
    width = duration_micros(duration)
    time_micros = col("_at")
    block = col("_own_block")
    time_cols = {
        "_at": to_micros("sent_time"),
        "_own_block": floor_div(to_micros("sent_time"), width),
    }

    def build_probe(
        side: str, block_offset: int, direction: int, last_included: Column
    ) -> Column:
        # Readings have even sort keys. A probe takes the odd key just past the last timestamp included in its sum.
        sort_key = last_included * 2 + direction
        fields = {
            "_side": lit(side),
            "_block": block + block_offset,
            "_direction": lit(direction),
            "_place": sort_key,
        }
        return struct(*alias_columns(fields))

    probes = array(
        build_probe("before", -1, _BACKWARD, time_micros - width),
        build_probe("before", 0, _FORWARD, time_micros - 1),
        build_probe("after", 0, _BACKWARD, time_micros + 1),
        build_probe("after", 1, _FORWARD, time_micros + width),
    )
    has_keys = col("machine_id").isNotNull() & col("sent_time").isNotNull()
    probe_rows = (
        events.filter(has_keys)
        .withColumns(time_cols)
        .select("id", "machine_id", inline(probes))
    )
    reading_rows = (
        drop_null_sent_time(readings)
        .withColumns(time_cols)
        .withColumns({"_block": block, "_place": time_micros * 2})
    )
    reading_rows = reading_rows.select(
        "id", "machine_id", "_block", "_place", *alias_columns(metrics)
    )
    rows = reading_rows.unionByName(probe_rows, allowMissingColumns=True)
    blocks = OrderedGroups.of(rows, ["machine_id", "_block"], ["_place", "id"])
    running_sums = blocks.sums_both_ways(
        {name: coalesce(name, lit(0)) for name in metrics}
    )
    is_prefix = col("_direction") == _FORWARD
    partial_sums = {
        name: when(is_prefix, col(f"{name}_up_to")).otherwise(col(f"{name}_from"))
        for name in metrics
    }
    probe_results = running_sums.filter(col("_side").isNotNull()).select(
        "id", "_side", *alias_columns(partial_sums)
    )
    sums = {
        f"{name}_{side}": F.sum(when(col("_side") == side, col(name)).otherwise(0))
        for name in metrics
        for side in ("before", "after")
    }
    null_key_events = events.filter(~has_keys).select("id")
    return (
        probe_results.unionByName(null_key_events, allowMissingColumns=True)
        .groupBy("id")
        .agg(*alias_columns(sums))
    )
