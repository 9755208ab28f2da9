"""Sample documents from potentially overlapping sources to match target mixture weights.

Word counts are aggregated by membership pattern: the set of sources a document belongs to. A min-cost flow allocates
each pattern's words to the source quotas. A pattern's documents are then concatenated in seeded order, once per epoch,
and each flow gets a contiguous range of word offsets. A document is assigned to the range containing its midpoint.
Near a range boundary, documents are reordered to match the quota as closely as possible.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from fenceline.llm.expressions import count_matches, text_or_empty
from fenceline.llm.flow import Source, min_cost_flow, allocate_budget
from fenceline.llm.words import WORD, lengths_to_offsets
from fenceline.sources.workspace import materialize

Weights = Mapping[Source, float] | Sequence[float]

# Enough slices (hash buckets) that most documents in a small source get their own and can be packed individually.
_MIN_SLICES = 1024
# Number of slices included in the exhaustive subset search at each range boundary.
_CLOSING_SLICES = 14

_QUOTA_TYPE = pa.struct(
    {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
)
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "pattern_size": pa.int64(),
        "quotas": pa.list_(_QUOTA_TYPE),
        "ends": pa.list_(pa.int64()),
    }
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many times to sample each document for a mix of `share` times the corpus word count.

    `sources` is an array of each document's sources, defaulting to just its `source`. `weights` maps sources to
    weights, or is a sequence cycled over the sources in code point order, nulls last. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed. If overlaps make the targets jointly
    infeasible, the sampled word count is maximised. Documents are never split, so flows are met to within one document.

    Returns one row per input row: `document`, a struct of the `carry` columns; `size`, its word count; `drawn_for`, the
    source each sampled copy counts towards; `taken`, the words sampled; and the `quotas` of its sources. Only one total
    per pattern is collected and broadcast. Raises `ValueError` if there are more than `max_patterns` patterns.

    Null is a valid source. Rows with null text, no words or no sources are never sampled. The result depends on `seed`
    but not on partitioning. Duplicate rows and null ids get no special handling, though rows with the same id, text
    and sources may swap results. Input column names cannot collide with the output. Empty input produces empty output.
    """
    sources = array("source") if sources is None else coalesce(sources, array())
    # Each level of the two-level prefix sum below handles about sqrt(n) rows, even with a single source.
    n_slices = max(math.isqrt(docs.count()), _MIN_SLICES)
    df = docs.select(
        struct(*carry).alias("document"),
        to_json(array_sort(array_distinct(sources.cast("array<string>")))).alias(
            "pattern"
        ),
        count_matches(text_or_empty(), WORD).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("slice", pmod("draw", lit(n_slices)))

    slices = materialize(
        df.groupBy("pattern", "slice").agg(F.sum("size").alias("size"))
    )
    pattern_sizes = slices.groupBy("pattern").agg(F.sum("size")).take(max_patterns + 1)
    if len(pattern_sizes) > max_patterns:
        raise ValueError(
            f"There are more than {max_patterns} sets of sources. Group them, or raise max_patterns."
        )
    plan = docs.sparkSession.createDataFrame(
        _allocate_quotas(dict(sorted(pattern_sizes)), weights, share, max_epochs)
    )

    slices_by_pattern = slices.join(
        broadcast(plan.select("pattern", "ends")), "pattern"
    ).groupBy("pattern")
    offsets = slices_by_pattern.applyInArrow(
        _compute_slice_offsets, "pattern string, slice long, slice_start long"
    )
    with_offsets = df.join(offsets, ["pattern", "slice"]).withColumn(
        "start", col("slice_start") + _offset_in_slice()
    )
    mix = with_offsets.join(broadcast(plan), "pattern").withColumn(
        "drawn_for", _assigned_sources(max_epochs)
    )
    return mix.select(
        "document",
        "size",
        "drawn_for",
        (F.size("drawn_for") * col("size")).alias("taken"),
        "quotas",
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a plan into one row per sampled copy, with the document's own columns."""
    return plan.select("document", explode("drawn_for")).select("document.*")


def _compute_slice_offsets(slices: pa.Table) -> pa.Table:
    """Compute the start offsets of one pattern's slices by packing them up to each range boundary in turn."""
    slices = slices.sort_by("slice")
    sizes = slices["size"].to_numpy()
    order = []
    remaining = range(len(sizes))
    epoch_size = max(sizes.sum(), 1)
    for boundary in sorted({end % epoch_size for end in slices["ends"][0].as_py()}):
        selected, remaining = pack_to_capacity(
            sizes, remaining, boundary - sizes[order].sum()
        )
        order += selected
    ordered_slices = slices.take([*order, *remaining])
    offsets = pa.array(lengths_to_offsets(ordered_slices["size"].to_numpy())[:-1])
    return ordered_slices.select(["pattern", "slice"]).append_column(
        "slice_start", offsets
    )


def pack_to_capacity(
    sizes: np.ndarray, indexes: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Split `indexes` into a subset whose `sizes` sum to approximately `capacity`, and the remainder.

    Items that fit are selected greedily in order. If a gap remains, an exhaustive search over the last selected and
    smallest remaining items finds the subset closest to `capacity`. This is optimal for a few long documents.
    """
    selected, remaining = [], []
    for index in indexes:
        if sizes[index] <= capacity:
            selected.append(index)
            capacity -= sizes[index]
        else:
            remaining.append(index)
    if capacity <= 0:
        return selected, remaining

    n_fixed = max(
        len(selected) - max(_CLOSING_SLICES // 2, _CLOSING_SLICES - len(remaining)), 0
    )
    fixed = selected[:n_fixed]
    swappable = selected[n_fixed:]
    candidates = [*swappable, *sorted(remaining, key=sizes.__getitem__)][
        :_CLOSING_SLICES
    ]
    # Each index into `gaps` is a bitmask of the candidate subset that leaves that gap.
    gaps = np.array([capacity + sizes[swappable].sum()])
    for index in candidates:
        gaps = np.concatenate([gaps, gaps - sizes[index]])
    best_mask = np.abs(gaps).argmin()
    best_subset = [
        index for bit, index in enumerate(candidates) if best_mask >> bit & 1
    ]
    return fixed + best_subset, [
        index for index in swappable + remaining if index not in best_subset
    ]


def _offset_in_slice() -> Column:
    window = Window.partitionBy("pattern", "slice").orderBy("draw")
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _allocate_quotas(
    pattern_sizes: Mapping[str, int], weights: Weights, share: float, max_epochs: int
) -> pa.Table:
    """Return one row per pattern with its source quotas and the end offset of each source's range."""
    patterns = {key: tuple(json.loads(key)) for key in pattern_sizes}
    source_sizes: dict[Source, int] = {}
    for key, pattern in patterns.items():
        for source in pattern:
            source_sizes[source] = source_sizes.get(source, 0) + pattern_sizes[key]
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(
                sorted(source_sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )

    caps = {source: max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_budget(share * sum(pattern_sizes.values()), weights, caps)
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_flow(
        {patterns[key]: size for key, size in pattern_sizes.items()}, quotas, max_epochs
    )
    rows = [
        {
            "pattern": key,
            "pattern_size": pattern_sizes[key],
            "quotas": [
                (source, source_sizes[source], targets[source]) for source in pattern
            ],
            "ends": list(
                accumulate(flow[source].get(pattern, 0) for source in pattern)
            ),
        }
        for key, pattern in patterns.items()
    ]
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _assigned_sources(max_epochs: int) -> Column:
    def find_range_index(epoch: Column) -> Column:
        doubled_midpoint = 2 * (epoch * col("pattern_size") + col("start")) + col(
            "size"
        )
        return F.size(F.filter("ends", lambda end: 2 * end <= doubled_midpoint))

    range_indexes = transform(sequence(lit(0), lit(max_epochs - 1)), find_range_index)
    valid_indexes = F.filter(
        range_indexes, lambda index: (index < F.size("ends")) & (col("size") > 0)
    )
    return transform(valid_indexes, lambda index: col("quotas")[index].source)
