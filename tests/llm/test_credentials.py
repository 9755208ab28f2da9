"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

from fenceline.llm.credentials import STRONG_PATTERNS, find_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
WEAK_SECRET = "madeUp4Test" * 3
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "x",
    ]
    fragments += ["AKIA", "ABCDEFG", "0123abcd"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklm",
        "é token=0123456789abcdef user=me " * 20_000,
        "a1" * 500_000,
    ]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    actual = [
        [tuple(span) for span in row.secrets if span.kind in STRONG_PATTERNS]
        for row in rows
    ]
    assert actual == [find_strong_spans(text or "") for text in texts]
    assert {kind for spans in actual[:400] for kind, _, _ in spans} == set(
        STRONG_PATTERNS
    )


def test_weak_matches_require_a_nearby_complementary_match(spark):
    login_matches = [("identifier", "user=robin"), ("secret", "pwd=tulip7")]
    cases = {
        WEAK_SECRET: [],
        "user=robin": [],
        "pwd=tulip7 pass=daisy8": [],
        "user=robin host=db.example.com": [],
        f"user={WEAK_SECRET}": [],
        "😀 user=robin\npwd=tulip7": login_matches,
        "user=robin\n \npwd=tulip7": [],
        "user=robin" + " " * 239 + "pwd=tulip7": login_matches,
        "user=robin" + " " * 240 + "pwd=tulip7": [],
        "login=sam\n\nuser=robin pwd=tulip7\n\nhost=example.com": login_matches,
        f"{ACCESS_ID} {WEAK_SECRET}": [("access", ACCESS_ID), ("secret", WEAK_SECRET)],
        "user=robin password=longenough12": [
            ("identifier", "user=robin"),
            ("assign", "password=longenough12"),
        ],
        "https://example.com 0123456789abcdef": [("hex", "0123456789abcdef")],
        "db://robin:tulip7@example.com:54": [
            ("identifier", "robin"),
            ("secret", "tulip7"),
            ("endpoint", "example.com:54"),
        ],
    }
    rows = find_secrets(documents(spark, list(cases))).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    } == cases


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    scanned = find_secrets(
        with_conflicting_columns(
            documents(spark, [ACCESS_ID] * 3, [1, 1, None]), "Secrets", "start"
        )
    )
    assert scanned.columns == ["doc_id", "text", "secrets", "start", "a.b"]
    assert [row.secrets for row in scanned.collect()] == [[("access", 0, 20)]] * 3
    assert find_secrets(documents(spark, [])).collect() == []
