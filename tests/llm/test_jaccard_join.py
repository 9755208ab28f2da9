"""Tests for the Jaccard similarity join and its building blocks against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fenceline.llm.divide_skip import InvertedLists
from fenceline.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from fenceline.llm.links import connected_components
from fenceline.llm.words import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    brute_force_components,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)

TOKEN_SETS = st.sets(st.integers(0, 25))


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = random_words(
            rng, rng.randrange(3), 4
        )
    return " ".join(words)


def search(sets, query, min_overlaps, page_sets):
    tokens = np.array([token for tokens in sets for token in tokens], np.int64)
    index = InvertedLists(
        tokens, lengths_to_offsets([len(tokens) for tokens in sets]), page_sets
    )
    matches = index.search(np.array(list(query), np.int64), np.array(min_overlaps))
    return [
        page * index.page_sets + offset
        for page, offsets in matches
        for offset in offsets
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(TOKEN_SETS, st.integers(1, 8)), min_size=1, max_size=40),
    TOKEN_SETS,
    st.integers(1, 20),
)
def test_search_returns_exactly_the_sets_meeting_min_overlap(entries, query, page_sets):
    sets, min_overlaps = zip(*entries)
    assert search(sets, query, min_overlaps, page_sets) == [
        i for i, (s, n) in enumerate(entries) if len(s & query) >= n
    ]


@pytest.mark.parametrize("page_sets", [1, 3, 256])
def test_merge_skip_does_not_miss_matches(page_sets):
    rng = random.Random(page_sets)
    sets = [
        set(rng.sample(range(300), rng.choice([5, 30, 199, 200, 290])))
        for _ in range(600)
    ]
    assert search(sets, range(300), [200] * 600, page_sets) == [
        i for i, s in enumerate(sets) if len(s) >= 200
    ]


@pytest.mark.parametrize("block_shingles", [4_000, 200_000])
def test_links_and_components_match_brute_force(spark, block_shingles):
    rng = random.Random(2)
    footer = random_words(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo",
        "one two three",
        "É",
        "é",
    ]
    for size, copies in [(90, 330), (40, 30), (12, 10), (400, 5), (30_000, 2)]:
        original = random_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(6)) for _ in range(copies)
        ]
    texts += [
        " ".join(random_words(rng, rng.randrange(12)) + footer) for _ in range(40)
    ]
    chain = random_words(rng, 300)
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 200, 10)]
    rng.shuffle(texts)

    sets = [get_shingles(text) for text in texts]
    sizes = [len(shingles) for shingles in sets]
    expected = brute_force_components(
        len(sets),
        lambda a, b: 7 * len(sets[a] & sets[b]) >= 3 * (sizes[a] + sizes[b]) > 0,
    )
    rows = collect_sorted_by_id(
        cluster_similar_documents(
            documents(spark, texts), block_shingles=block_shingles, shard_bytes=50_000
        )
    )
    assert [row.n_shingles for row in rows] == sizes
    assert [(row.n_links, row.component_id) for row in rows] == expected


def test_threshold_is_inclusive_and_duplicate_and_null_ids_are_handled(spark):
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "p q r s t u v",
        "p q r s t u",
        "same",
        "same",
        "same",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, None]),
        "key",
        "n_links",
        "row",
        "turn",
    )
    actual = [
        (row.doc_id, row.n_links, row.component_id)
        for row in collect_sorted_by_id(cluster_similar_documents(docs))
    ]
    assert actual == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (4, 1, 4),
        (None, 0, None),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated)] == [
        0,
        2,
        3,
        4,
        None,
    ]


def test_empty_input(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(5000, 5000), (1, 0)]
    )
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), links_per_task=100
        ).collect()
    )
    assert actual == dict.fromkeys(range(301), 0) | dict.fromkeys(
        [*range(1000, 1300), 2000], 1000
    )
