"""Text spans as arrays of `kind`, `start`, `end` structs. Offsets are zero-based code points; `end` is exclusive."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    zip_with,
)

from fenceline.llm.expressions import (
    count_at_most,
    map_fields,
    indexes_where,
    let,
    make_struct,
    cumulative_sum,
)


def find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return a struct with the leftmost non-overlapping matches of each kind's pattern.

    Each match is a span with its `value` and the text `before` and `after` it, up to the adjacent matches. Patterns
    must not match the empty string.
    """

    def scan(kind: str, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            return when(
                size(values) > 0,
                make_struct(kind=lit(kind), values=values, gaps=split(text, pattern)),
            )

        return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    def locate_matches(matches: Column) -> Column:
        values, gaps = matches["values"], matches.gaps

        def build_match(end: Column, i: Column) -> Column:
            start = end - length(values[i])
            return make_struct(
                kind=matches.kind,
                start=start,
                end=end,
                value=values[i],
                before=gaps[i],
                after=gaps[i + 1],
            )

        ends = cumulative_sum(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return when(matches.isNotNull(), transform(ends, build_match)).otherwise(
            array()
        )

    return map_fields(
        {kind: scan(kind, pattern) for kind, pattern in patterns.items()},
        locate_matches,
    )


def strip_match_text(span: Column, **fields: Column) -> Column:
    """Drop the text fields from a match, so that results do not leak the matched content."""
    return make_struct(kind=span.kind, start=span.start, end=span.end, **fields)


def count_overlaps(spans: Column, others: Column, margin: int = 0) -> Column:
    """Count the `others` that overlap each span once it is padded by `margin`. `spans` must be sorted and disjoint.

    This is a sort-merge interval join: count those that start before the span ends, minus those that end by its start.
    """
    started = count_at_most(
        others.start, transform(spans, lambda span: span.end + margin - 1)
    )
    ended = count_at_most(
        others.end, transform(spans, lambda span: span.start - margin)
    )
    return zip_with(started, ended, lambda n_started, n_ended: n_started - n_ended)


def filter_spans(
    spans: Column, values: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Keep the spans whose corresponding element in `values` satisfies `predicate`."""
    return let(values, lambda bound: F.filter(spans, lambda _, i: predicate(bound[i])))


def exclude_overlapping(spans: Column, others: Column) -> Column:
    """Drop the spans that overlap any of `others`. `spans` must be sorted and disjoint."""
    return let(
        spans,
        lambda bound: filter_spans(
            bound, count_overlaps(bound, others), lambda count: count == 0
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its kind, e.g. `<EMAIL>`. Overlapping spans merge and use the first's kind."""

    def merge_overlapping(sorted_spans: Column, ends: Column) -> Column:
        # With starts and ends sorted separately, a merged interval ends where as many spans have ended as have started.
        first_indexes = indexes_where(
            sorted_spans, lambda span, i: (i == 0) | (span.start >= get(ends, i - 1))
        )
        last_indexes = indexes_where(
            ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1).start >= end, lit(True)),
        )
        return zip_with(
            first_indexes,
            last_indexes,
            lambda first, last: sorted_spans[first].withField("end", ends[last]),
        )

    def replace_spans(merged_spans: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def render_segment(span: Column, i: Column) -> Column:
            trailing_text = slice_text(
                span.end, coalesce(get(merged_spans, i + 1).start, size(characters))
            )
            return concat(lit("<"), upper(span.kind), lit(">"), trailing_text)

        return concat(
            slice_text(lit(0), merged_spans[0].start),
            array_join(transform(merged_spans, render_segment), ""),
        )

    merged_spans = let(
        make_struct(ordered=sort_by_start(spans), ends=sort_array(spans.end)),
        lambda bound: merge_overlapping(bound.ordered, bound.ends),
    )
    # Slice a character array, since taking substrings would rescan the text from the start for every span.
    redacted = let(
        make_struct(cuts=merged_spans, characters=split(text, "")),
        lambda bound: replace_spans(bound.cuts, bound.characters),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def sort_by_start(spans: Column) -> Column:
    """Sort spans by ascending start offset. The sort is stable."""
    return sort_array(
        transform(
            spans, lambda span, i: make_struct(start=span.start, turn=i, span=span)
        )
    ).span


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
