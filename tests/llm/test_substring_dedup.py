"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from fenceline.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    removed_by_doc = [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_doc
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(words_by_doc, removed_by_doc)
    ]


def assert_matches_brute_force(spark, texts, window):
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(documents(spark, texts), window, shard_bytes=20_000)
    )
    assert [split_words(row.text) for row in rows] == brute_force_dedup(texts, window)
    for row, text in zip(rows, texts):
        assert row.n_words == len(split_words(text))
        assert (
            row.n_removed
            == row.n_words - len(split_words(row.text))
            == sum(end - start for start, end in row.repeats)
        )


def test_detects_duplicates_at_any_offset_only_if_at_least_window_length(spark):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for offset in range(20):
        for length in (34, 35, 36, 60):
            passage = random_words(rng, length)
            texts += [
                " ".join(random_words(rng, n) + passage + random_words(rng, n % 3))
                for n in (offset, 2 * offset + 1)
            ]
    texts += [
        "la " * 35,
        "lo " * 36,
        " ".join(random_words(rng, 100_000) + passage + random_words(rng, 5)),
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 2, 8, 9])
def test_dense_overlapping_duplicates(spark, window):
    rng = random.Random(window)
    vocab_size = 3 if window > 2 else 2000 // window**5
    texts = [
        " ".join(random_words(rng, rng.randrange(60), vocab_size)) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, window)


def test_duplicate_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(
            documents(spark, ["x\ty\na b  c d\nz ", "a b c d", "A b c e"]), window=3
        )
    )
    assert [row.text for row in rows] == ["x\ty\nz ", "", "A b c e"]
    assert [row.repeats for row in rows] == [[(2, 6)], [(0, 4)], []]


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b c", "a b c", "d e f"], [1, 1, None]),
        "shard",
        "n_words",
        "keys",
    )
    assert [
        (row.doc_id, row.n_removed)
        for row in collect_sorted_by_id(remove_duplicate_substrings(docs, 3))
    ] == [(1, 3), (1, 3), (None, 0)]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
