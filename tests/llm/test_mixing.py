"""Tests for source mixing: budget allocation, min-cost flow against brute force, and document selection."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from fenceline.llm.flow import min_cost_flow, allocate_budget
from fenceline.llm.mixing import pack_to_capacity, apply_mix_plan, plan_mix
from tests.llm.corpora import documents, with_conflicting_columns

PATTERNS = [("a", "b"), ("a",), ("b", "c")]


def test_allocate_budget_redistributes_excess_over_caps():
    targets = allocate_budget(
        100,
        {"a": 5, "b": 3, "c": 1, "d": 1},
        {"a": 10, "b": 40, "c": 99, "d": 99, None: 7},
    )
    assert targets == {"a": 10, "b": 40, "c": 25, "d": 25, None: 0}


@settings(database=None, deadline=None)
@given(st.tuples(*[st.integers(0, 3)] * 3), st.tuples(*[st.integers(0, 4)] * 3))
def test_min_cost_flow_maximizes_flow_then_minimizes_cost(sizes, quotas):
    sizes, quotas = dict(zip(PATTERNS, sizes)), dict(zip("abc", quotas))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def objective(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(outflow[p] <= 3 * sizes[p] for p in outflow) and all(
            inflow[s] <= quotas[s] for s in inflow
        )
        return (
            (
                outflow.total(),
                -sum(
                    (n // sizes[p] + 1) ** 2 for p in outflow for n in range(outflow[p])
                ),
            )
            if is_feasible
            else (-1, 0)
        )

    flow = min_cost_flow(sizes, quotas, max_epochs=3)
    optimum = max(
        map(objective, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        objective([flow[source].get(pattern, 0) for pattern, source in arcs]) == optimum
    )


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(8)
    sources = ["B"] * 20 + ["a"] * 500 + ["é"] * 200 + [None] * 280
    docs = documents(
        spark, ["word " * rng.randint(1, 40) for _ in sources], source=sources
    )
    rows = plan_mix(docs, (5, 2, 1)).collect()
    quotas = {row.quotas[0].source: row.quotas[0] for row in rows}
    remaining = sum(row.size for row in rows) - 3 * quotas["B"].source_size
    expected = {
        "B": 3 * quotas["B"].source_size,
        "a": remaining * 2 / 8,
        "é": remaining / 8,
        None: remaining * 5 / 8,
    }
    assert {source: quota.target for source, quota in quotas.items()} == expected
    for source, target in expected.items():
        source_rows = [row for row in rows if row.document.source == source]
        repeat_counts = {row.taken / row.size for row in source_rows}
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)

    def collect_allocations(plan):
        return dict(plan.select("document.doc_id", "taken").collect())

    baseline = {row.document.doc_id: row.taken for row in rows}
    assert (
        collect_allocations(plan_mix(docs.repartition(7), (5, 2, 1)))
        == baseline
        != collect_allocations(plan_mix(docs, (5, 2, 1), seed=1))
    )


def test_short_documents_fill_quota_when_long_document_would_overshoot(spark):
    sizes = [3000] * 3 + [20] * 150
    source_names = "abcdefghi"
    docs = documents(
        spark,
        ["word " * size for size in sizes] * 9,
        source=[name for name in source_names for _ in sizes],
    )
    plan = plan_mix(docs, (5, 2, 1))
    deviations = (
        plan.groupBy("quotas")
        .agg(F.abs(F.sum("taken") - col("quotas")[0].target).alias("miss"))
        .collect()
    )
    assert sum(row.miss <= 20 for row in deviations) >= 7
    assert max(row.miss for row in deviations) <= 1500


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 500), max_size=10), st.integers(-5, 3000))
def test_pack_to_capacity_is_optimal_for_small_inputs(sizes, capacity):
    selected, remaining = pack_to_capacity(
        np.array(sizes, np.int64), range(len(sizes)), capacity
    )
    assert sorted(selected + remaining) == list(range(len(sizes)))
    min_deviation = min(
        abs(capacity - sum(subset))
        for subset in product(*((0, size) for size in sizes))
    )
    assert abs(capacity - sum(sizes[i] for i in selected)) == min_deviation


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_prefers_two_documents_that_meet_target_over_one_that_underfills(spark, seed):
    docs = documents(
        spark,
        ["word " * size for size in (700, 800, 900, 600, 400, 600)],
        source=["a"] * 6,
    )
    assert (
        plan_mix(docs, (1,), share=0.25, seed=seed).agg(F.sum("taken")).first()[0]
        == 1000
    )


def test_multi_source_documents_are_assigned_to_avoid_repetition(spark):
    docs = documents(spark, ["word"] * 100, tags=["a,b"] * 50 + ["a"] * 50)
    rows = plan_mix(docs, {"a": 1, "b": 1}, sources=split("tags", ",")).collect()
    assert Counter((row.document.tags, *row.drawn_for) for row in rows) == {
        ("a,b", "b"): 50,
        ("a", "a"): 50,
    }


def test_edge_case_rows_and_conflicting_columns(spark):
    texts = [None, "", "x y", "x y", "x y", "z " * 200_000]
    ids = [0, 1, 2, 2, None, 5]
    docs = with_conflicting_columns(
        documents(spark, texts, ids, source=list("eeaaab")),
        "size",
        "pattern",
        "document",
        "col",
    )
    mixed = apply_mix_plan(plan_mix(docs, {"a": 1, "b": 1, "e": 1}))
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {2: 6, None: 3, 5: 1}


def test_empty_input_and_exceeding_max_patterns(spark):
    assert plan_mix(documents(spark, [], source=[]), (1,)).collect() == []
    with pytest.raises(ValueError, match="sets of sources"):
        plan_mix(documents(spark, ["x", "y"], source=["a", "b"]), (1,), max_patterns=1)
