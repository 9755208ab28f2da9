"""Line-level cleaning: remove non-prose lines, then reject documents that lose too much content.

Uses only column expressions and requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from fenceline.llm.expressions import (
    count_matches,
    apply_text_steps,
    let,
    make_struct,
    total,
    extract_words,
)
from fenceline.llm.words import WORD

RULES = ("navigation", "boilerplate", "punctuation")

_REPEAT_WINDOW = 5

_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*+(?:\s|\z)|[。！？।؟]"""
_SYMBOL_RUN = r"[#*$%&<>=~^!?]{2,}+"
_MENU_SEPARATOR = r"[|•·]|\x20[>»›/]\x20"
# Density threshold for noise and menus: at least one symbol run or separator per this many words.
_WORDS_PER_MARK = 4

# Matches lines that contain only the label of a web page control.
_PAGE_CONTROL = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|(?:next|previous) page|back to top|skip to (?:main )?content"
    r"|read more|(?:log|sign) ?(?:in|out|up)|share(?: this)?|print|subscribe|page [0-9]+ of [0-9]+)\W*+\z"
)
# Legal and technical boilerplate. Only applied to short lines, since prose may mention the same phrases.
_NOTICE = (
    r"©|\b(?:all rights reserved|copyright (?:\(c\)|[0-9]{4})|(?:licensed|released) under|privacy policy"
    r"|terms (?:of (?:use|service)|and conditions)|(?:uses?|accept) cookies|cookie policy|enable javascript"
    r"|lorem ipsum|powered by|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)"
)
_MAX_NOTICE_LENGTH = 200


def clean_lines(
    docs: DataFrame,
    max_loss: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove lines that fail a rule from each full `text`, and flag whether to keep the document.

    The rules are `navigation` (a menu or page control), `boilerplate` (a short notice) and `punctuation` (no sentence
    terminator, or a high density of symbol runs). Adds these columns:

    - `clean_text`; `n_navigation`, `n_boilerplate` and `n_punctuation`, the lines removed per rule; and `lost_share`,
      the fraction of characters removed, counting only lines that contain a word.
    - Statistics of the original text: `n_words`; `word_chars`; `n_symbols`; `n_dup_lines`, the lines that contain a
      word and duplicate an earlier line; and `n_repeat_words`, the words covered by duplicate 5-grams.
    - `base_failed`: the text has fewer than `min_words` words, or more than `max_repeat_percent` of them are repeated.
    - `kept`: `base_failed` is false and `lost_share` is at most `max_loss`. Values exactly at any threshold pass.

    Rows are evaluated independently, so duplicates get the same result and empty input produces empty output. Null
    text is treated as empty and rejected. Other columns pass through unless an added column overwrites them.
    """
    text = col("text")
    lines = col("lines")
    failed_lines = col("failed")
    stats = col("measures")
    non_blank_lines = F.filter(lines, lambda line: line.weight > 0).text
    too_repetitive = 100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
    base_failed = (stats.n_words < min_words) | too_repetitive
    lost_share = coalesce(
        try_divide(total(failed_lines.weight), total(lines.weight)), lit(0.0)
    )
    return apply_text_steps(
        docs,
        {
            "measures": let(extract_words(text), _compute_word_stats),
            "lines": transform(split(text, "\n"), _classify_line),
        },
        {"failed": F.filter(lines, lambda line: line.fault.isNotNull())},
        {
            "clean_text": array_join(
                F.filter(lines, lambda line: line.fault.isNull()).text, "\n"
            ),
            **{f"n_{rule}": _count_equal(failed_lines.fault, rule) for rule in RULES},
            "lost_share": lost_share,
            "n_words": stats.n_words,
            "word_chars": stats.word_chars,
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": (
                size(non_blank_lines) - size(array_distinct(non_blank_lines))
            ).cast("long"),
            "n_repeat_words": stats.n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= max_loss),
        },
    )


def _count_equal(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _classify_line(line: Column) -> Column:
    def has_high_density(pattern: str) -> Column:
        return let(
            count_matches(line, pattern),
            lambda n: (n > 1) & (n * _WORDS_PER_MARK >= count_matches(line, WORD)),
        )

    def apply_rules(length: Column) -> Column:
        failed_rule = (
            when(length == 0, None)
            .when(
                line.rlike(_PAGE_CONTROL) | has_high_density(_MENU_SEPARATOR),
                "navigation",
            )
            .when(
                (length <= _MAX_NOTICE_LENGTH) & lower(line).rlike(_NOTICE),
                "boilerplate",
            )
            .when(
                ~line.rlike(_SENTENCE_END) | has_high_density(_SYMBOL_RUN),
                "punctuation",
            )
        )
        return make_struct(text=line, weight=length, fault=failed_rule)

    # Blank lines are paragraph separators, so keep them with zero weight.
    return let(when(line.rlike(WORD), F.length(line)).otherwise(0), apply_rules)


def _compute_word_stats(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (_REPEAT_WINDOW - 1))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
    )
    return make_struct(
        n_words=size(words).cast("long"),
        word_chars=F.length(concat_ws("", words)).cast("long"),
        n_repeat_words=when(
            size(words) > _REPEAT_WINDOW, let(windows, _count_repeated_words)
        ).otherwise(0),
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.words == get(ordered, i - 1).words) | (
                window.words == get(ordered, i + 1).words
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # The first window has no predecessor and `least` ignores nulls, so it counts in full.
        return total(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
            )
        )

    ordered = sort_array(
        transform(windows, lambda window, start: make_struct(words=window, start=start))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates, let(let(ordered, find_duplicate_starts), count_covered_words)
    ).otherwise(0)
