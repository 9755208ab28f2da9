"""Detect secrets and related credential parts in text, using only column expressions.

Strong patterns are sufficient evidence on their own. Weak patterns are not: a username, short password or host is
usually harmless alone, but together they grant access. A weak candidate is reported only if an interval join finds a
complementary match in the same paragraph, within a few lines. The join is a per-row merge, so it needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    length,
    regexp_extract,
    size,
    transform,
    when,
    zip_with,
)

from fenceline.llm.expressions import count_at_most, apply_text_steps, make_struct
from fenceline.llm.spans import (
    exclude_overlapping,
    strip_match_text,
    sort_by_start,
    count_overlaps,
    filter_spans,
    find_matches,
)

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_MIN_SECRET_LENGTH = 12

# Always reported: a long value assigned to a sensitive name, a cloud access key id, and a long hex string.
STRONG_PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}


@dataclass(frozen=True)
class _WeakRule:
    """Rule for a weak kind: its regexes, its complementary kinds, and the strong kinds that suppress it on overlap."""

    spellings: tuple[str, ...]
    complements: tuple[str, ...]
    covered_by: tuple[str, ...]


_IDENTIFIER_NAMES = (
    "user(?:_?name)?|login|uid|account|(?:user|account|client|app|key)_?id"
)
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?"
_TOKEN = r"[A-Za-z0-9+/]"
_WEAK_RULES = {
    "identifier": _WeakRule(
        (
            rf"(?<![A-Za-z])(?i:{_IDENTIFIER_NAMES}){_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}+",
            r"(?<=://)[\w.%-]++(?=:[^\s/@]++@)",
        ),
        complements=("assign", "hex", "secret"),
        covered_by=("assign", "access"),
    ),
    "secret": _WeakRule(
        (
            rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key){_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,}}+""",
            r"(?<=:)(?<=://[\w.%-]{1,64}:)[^\s/@]++(?=@)",
            rf"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?={_TOKEN}*[a-z])(?={_TOKEN}*[A-Z])(?={_TOKEN}*[0-9]){_TOKEN}++={{0,2}}",
        ),
        complements=("access", "identifier", "endpoint"),
        covered_by=("assign", "access", "hex"),
    ),
    "endpoint": _WeakRule(
        (
            rf"""(?<=://)(?![^\s/@]*+@){_HOST}(?:/[^\s"'<>?]*+)?""",
            rf"(?<=@)(?<=://[^\s/@]{{1,200}}@){_HOST}",
            rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![A-Za-z0-9+]++://){_HOST}",
            r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}",
        ),
        complements=("assign", "access", "secret"),
        covered_by=("assign",),
    ),
}

# In every complementary pair, at least one part matches this pattern.
_WEAK_PREFILTER = "[:=]|AKIA"
_PARAGRAPH_BREAK = r"\n[\x20\t\r]*+\n"


def find_secrets(docs: DataFrame, reach: int = 240) -> DataFrame:
    """Add `secrets`: the spans detected in each full `text`, sorted by start and then kind, strong kinds first.

    The kinds in `STRONG_PATTERNS` are always reported. An `identifier`, `secret` or `endpoint` is reported if a
    complementary match is fewer than `reach` code points away with no blank line in between. Use `spans.redact` to
    remove the spans from the text.

    Rows are scanned independently, so duplicate rows get the same spans and empty input gives empty output. Null text
    has no spans. Other columns pass through unchanged; an existing `secrets` column is replaced.
    """
    text = col("text")
    strong = col("strong")
    weak = col("weak")
    weak_patterns = {
        kind: "|".join(rule.spellings) for kind, rule in _WEAK_RULES.items()
    } | {"breaks": _PARAGRAPH_BREAK}
    return apply_text_steps(
        docs,
        {"proposed": find_matches(text, STRONG_PATTERNS)},
        {
            "strong": F.filter(
                concat(*(col("proposed")[kind] for kind in STRONG_PATTERNS)),
                _is_long_enough,
            )
        },
        {"weak": when(text.rlike(_WEAK_PREFILTER), find_matches(text, weak_patterns))},
        {
            "parts": sort_by_start(
                transform(
                    concat(strong, *(weak[kind] for kind in _WEAK_RULES)),
                    lambda match: strip_match_text(match),
                )
            )
        },
        {"placed": _offset_by_paragraph(col("parts"), weak.breaks, reach)},
        {"linked": coalesce(_filter_paired_candidates(col("placed"), reach), array())},
        {
            "secrets": sort_by_start(
                concat(
                    transform(strong, lambda match: strip_match_text(match)), "linked"
                )
            )
        },
    )


def _is_long_enough(match: Column) -> Column:
    # The regex must still consume short values, so the length check cannot be part of the pattern.
    return (match.kind != "assign") | (
        length(regexp_extract(match.value, _ASSIGNMENT, 2)) >= _MIN_SECRET_LENGTH
    )


def _offset_by_paragraph(spans: Column, breaks: Column, reach: int) -> Column:
    """Shift spans by `reach` per paragraph so they cannot pair across paragraphs. `part` keeps the original span."""
    shifts = transform(
        count_at_most(breaks.start, spans.start),
        lambda paragraph: paragraph.cast("long") * reach,
    )
    return zip_with(
        spans,
        shifts,
        lambda span, shift: make_struct(
            start=span.start + shift, end=span.end + shift, part=span
        ),
    )


def _filter_paired_candidates(shifted_spans: Column, reach: int) -> Column:
    """Return weak candidates that have a nearby complementary match and are not already covered by a strong match."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(shifted_spans, lambda span: span.part.kind.isin(*kinds))

    def interval_join(sides: Column) -> Column:
        # Subtract overlapping matches, since the same characters cannot serve as both parts of a pair.
        nearby = count_overlaps(sides.own, sides.others, reach)
        overlapping = count_overlaps(sides.own, sides.others)
        pair_counts = zip_with(
            nearby,
            overlapping,
            lambda n_nearby, n_overlapping: n_nearby - n_overlapping,
        )
        return exclude_overlapping(
            filter_spans(sides.own, pair_counts, lambda count: count > 0),
            sides.covering,
        ).part

    join_inputs = (
        make_struct(
            own=filter_by_kind(kind),
            others=filter_by_kind(*rule.complements),
            covering=filter_by_kind(*rule.covered_by),
        )
        for kind, rule in _WEAK_RULES.items()
    )
    return when(
        size(shifted_spans) > 1, flatten(transform(array(*join_inputs), interval_join))
    )
