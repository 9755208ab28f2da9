"""Tests for line-level cleaning. The low-quality lines are synthetic."""

import random
from collections import Counter

from fenceline.llm.line_rules import clean_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    parts = ["a ", "b ", "a\n", "\n", "\r", "😀", "#|", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    text_at_threshold = "a b c d e a b c d e " + " ".join(map(str, range(40))) + "."
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b c.\n" * 50_000,
        text_at_threshold,
    ]
    rows = collect_sorted_by_id(clean_lines(documents(spark, texts)))
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == [
        measures(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)
    assert rows[-1].kept


def test_removes_failing_lines_and_rejects_documents_above_removal_threshold(spark):
    body = random_prose(random.Random(6))
    junk = "Home | News | Contact\nNext page.\nAll rights reserved.\nno sentence here\nWIN!! BIG!! NOW!!"
    policy_mention_text = f"{body} They read the privacy policy."
    texts = [
        f"{junk}\n{body}\n",
        f"{body}\n{'x' * len(body)}",
        f"{body}\n{'x' * len(body)}x",
        policy_mention_text,
    ]
    page, at_threshold, above_threshold, policy_mention = collect_sorted_by_id(
        clean_lines(documents(spark, texts))
    )
    assert (
        page.clean_text,
        page.n_navigation,
        page.n_boilerplate,
        page.n_punctuation,
    ) == (f"{body}\n", 2, 1, 2)
    assert (page.kept, at_threshold.lost_share, at_threshold.kept) == (True, 0.5, True)
    assert (above_threshold.kept, above_threshold.base_failed) == (False, False)
    assert policy_mention.clean_text == policy_mention_text


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [random_prose(random.Random(7))] * 3, [1, 1, None]),
        "kept",
        "lines",
    )
    assert [(row.kept, row.lines) for row in clean_lines(docs).collect()] == [
        (True, "mine")
    ] * 3
    assert clean_lines(documents(spark, [])).collect() == []
