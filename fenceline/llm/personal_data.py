"""Detect and redact personal data (PII) using regex matching, validation and context-based scoring.

Uses only column expressions. The patterns never backtrack or recurse over a run of characters, so texts of any
length are scanned in linear time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    substr,
    transform,
    when,
)

from fenceline.llm.expressions import apply_text_steps, total
from fenceline.llm.spans import (
    exclude_overlapping,
    strip_match_text,
    find_matches,
    redact,
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.3
# Context words that suggest a number is not PII.
_NON_PII_CONTEXT = "version|build|order|invoice|serial|tracking|isbn|sku|part"


def _extract_digits(value: Column) -> Column:
    return transform(
        regexp_extract_all(value, lit("[0-9]"), 0), lambda digit: digit.cast("int")
    )


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(regexp_replace(value, "[^0-9]+", "")).between(min_digits, max_digits)


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    terms = transform(
        reverse(_extract_digits(value)),
        lambda digit, i: when(i % 2 == 0, digit)
        .when(digit < 5, digit * 2)
        .otherwise(digit * 2 - 9),
    )
    return _has_digit_count(value, 13, 19) & (total(terms) % 10 == 0)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""
    rotated = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit("[A-Z0-9]"), 0
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _is_routing_number(value: Column) -> Column:
    """Validate the ABA checksum: the digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    return (
        total(
            transform(
                _extract_digits(value), lambda digit, i: digit * lit([3, 7, 1])[i % 3]
            )
        )
        % 10
        == 0
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


@dataclass(frozen=True)
class _Recognizer:
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: str


_LOCAL_PART = "[A-Za-z0-9._%+-]"

# Recognizers whose valid matches are always reported, regardless of score.
BASE_RECOGNIZERS = {
    "email": _Recognizer(
        # A match can only start at the beginning of a run of local-part characters or at the end of the previous match.
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        0.9,
        "e-?mail|mailto|contact|courriel|correo",
    ),
    "ip": _Recognizer(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        "ip|address|host|client|server",
    ),
    "card": _Recognizer(
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.7,
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    "phone": _Recognizer(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _has_digit_count(value, 9, 15),
        0.7,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
}

# Recognizers subject to the score threshold. At the default threshold, scores below 0.5 need a context word.
_SCORED_RECOGNIZERS = {
    "iban": _Recognizer(
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.7,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # Catches card numbers that the `card` recognizer misses because of adjacent digits, such as an expiry date.
    "embedded_card": _Recognizer(
        r"(?<![0-9])[2-6][0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _is_card,
        0.5,
        BASE_RECOGNIZERS["card"].context,
    ),
    "local_phone": _Recognizer(
        r"(?<![0-9])(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        lambda _: lit(True),
        0.5,
        BASE_RECOGNIZERS["phone"].context,
    ),
    "ssn": _Recognizer(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        0.4,
        "ssn|social security",
    ),
    "routing_number": _Recognizer(
        r"(?<![0-9A-Za-z])[0-9]{9}\b", _is_routing_number, 0.3, "routing|aba|transit"
    ),
}


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add `personal_data`: the PII spans in each full `text`, ordered by kind and start, each with a `score` up to 1.

    Valid `BASE_RECOGNIZERS` matches are always reported. An `iban`, `embedded_card`, `local_phone`, `ssn` or
    `routing_number` match is reported if it does not overlap a base match and scores at least `min_score`.

    Rows are evaluated independently, so duplicates get the same spans and empty input produces empty output. Null
    text has no spans. Other columns pass through, but an existing `personal_data` column is overwritten.
    """
    return apply_text_steps(docs, *_build_detection_steps(min_score))


def redact_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace the spans found by `find_personal_data` with placeholders such as `<EMAIL>`. Null text stays null."""
    return apply_text_steps(
        docs,
        *_build_detection_steps(min_score),
        {"text": redact(col("original"), col("personal_data"))},
    )


def _build_detection_steps(min_score: float) -> list[dict[str, Column]]:
    """Build the projection steps that derive `personal_data` from `text`."""
    text = col("text")
    matches = col("proposed")
    base_spans = col("base")

    def filter_spans(spans: Column) -> Column:
        return exclude_overlapping(
            F.filter(spans, lambda span: span.score >= min_score), base_spans
        )

    patterns = {
        kind: recognizer.pattern
        for kind, recognizer in (BASE_RECOGNIZERS | _SCORED_RECOGNIZERS).items()
    }
    detected_spans = concat(base_spans, flatten(transform("scored", filter_spans)))
    return [
        # Every pattern requires a digit or an at sign, so skip texts with neither.
        {"proposed": when(text.rlike("[0-9@]"), find_matches(text, patterns))},
        {
            "base": concat(
                *(
                    _validate_matches(matches[kind], recognizer)
                    for kind, recognizer in BASE_RECOGNIZERS.items()
                )
            ),
            "scored": array(
                *(
                    _validate_matches(matches[kind], recognizer)
                    for kind, recognizer in _SCORED_RECOGNIZERS.items()
                )
            ),
        },
        {"personal_data": when(matches.isNotNull(), detected_spans).otherwise(array())},
    ]


def _validate_matches(matches: Column, recognizer: _Recognizer) -> Column:
    """Return the matches that pass validation, with context-adjusted scores."""

    def score_match(match: Column) -> Column:
        evidence = _has_context_word(match, recognizer.context) - _has_context_word(
            match, _NON_PII_CONTEXT
        )
        return strip_match_text(
            match,
            score=least(
                F.round(recognizer.score + _CONTEXT_WEIGHT * evidence, 2), lit(1.0)
            ),
        )

    return transform(
        F.filter(matches, lambda match: recognizer.is_valid(match.value)), score_match
    )


def _has_context_word(match: Column, context_words: str) -> Column:
    """Return 1 if any of `context_words` appears in the context window around the match, otherwise 0."""
    before = right(match.before, lit(_CONTEXT_BEFORE))
    after = left(match.after, lit(_CONTEXT_AFTER))
    return (
        concat_ws(" ", before, after)
        .rlike(rf"(?iu)\b(?:{context_words})\b")
        .cast("int")
    )
