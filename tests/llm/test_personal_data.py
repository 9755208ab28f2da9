"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import random
import re

from fenceline.llm.personal_data import (
    BASE_RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    parts = [
        "a",
        "@b.c",
        "@",
        "_",
        ".",
        "1.2",
        ".0255",
        ".256",
        "+1",
        " ",
        "-",
        "(55)",
        "4111",
        CARD_NUMBER,
        "😀é",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(600)] + [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
    ]
    rows = collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    actual = [
        [span[:3] for span in row.personal_data if span.kind in BASE_RECOGNIZERS]
        for row in rows
    ]
    assert actual == [find_base_spans(text or "") for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(BASE_RECOGNIZERS)


def test_validators_filter_matches_and_context_adjusts_scores(spark):
    cases = {
        CARD_NUMBER: [("card", 0.7)],
        f"Visa: {CARD_NUMBER}": [("card", 1.0)],
        f"order {CARD_NUMBER}": [("card", 0.4)],
        "4111 1111 1111 1112": [],
        f"{CARD_NUMBER} 12 2031": [("embedded_card", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.7)],
        "IBAN GB82WEST12345698765432.": [("iban", 1.0)],
        "GB83WEST12345698765432": [],
        "123-45-6789": [],
        "123-45-6789 is my SSN": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "routing 123456780": [("routing_number", 0.6)],
        "routing 123456781": [],
        "(202) 555-0143": [("local_phone", 0.5)],
        "+1 (202) 555-0143": [("phone", 0.7)],
        "part 202-555-0143": [],
    }
    rows = find_personal_data(documents(spark, list(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_data]
        for row in rows
    } == cases


def test_redaction_handles_edge_cases_overlapping_spans_and_long_texts(spark):
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
    ]
    cases = {text: text for text in unchanged_texts} | {
        f"😀 a@example.com, 10.0.0.1\n{CARD_NUMBER}": "😀 <EMAIL>, <IP>\n<CARD>",
        "to a@10.0.0.1.example é": "to <EMAIL> é",
        "10.0.0.1+1 202 555 0143": "<IP><PHONE>",
        "a@b" + ".c" * 100_000: "<EMAIL>",
        "é a@example.com " * 30_000: "é <EMAIL> " * 30_000,
    }
    assert [
        row.text
        for row in collect_sorted_by_id(
            redact_personal_data(documents(spark, list(cases)))
        )
    ] == list(cases.values())


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    result = find_personal_data(
        with_conflicting_columns(
            documents(spark, [CARD_NUMBER] * 3, [1, 1, None]), "personal_data", "kind"
        )
    )
    assert result.columns == ["doc_id", "text", "personal_data", "kind", "a.b"]
    assert [row.personal_data for row in result.collect()] == [
        [("card", 0, 19, 0.7)]
    ] * 3
    assert find_personal_data(documents(spark, [])).collect() == []
