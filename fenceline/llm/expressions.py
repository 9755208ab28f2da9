"""Helpers for operators built from native column expressions. None is quadratic in the text length."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fenceline.llm.words import WORD
from fenceline.operators.reshape import compute_once

_SCAN_BLOCK = 256


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def extract_words(text: Column) -> Column:
    """Return an array of the words in `text`."""
    return regexp_extract_all(text, lit(WORD), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of matches of `pattern` as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def map_fields(
    values: Mapping[str, Column], func: Callable[[Column], Column]
) -> Column:
    """Build a struct by applying `func` to each named value. The `func` expression appears only once in the plan."""
    results = transform(array(*values.values()), lambda value: func(value))
    return let(
        results,
        lambda bound: make_struct(**{name: bound[i] for i, name in enumerate(values)}),
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    new_names = {
        name.lower()
        for name in df.select(fields.alias("fields")).schema["fields"].dataType.names
    }
    passthrough = (
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in new_names
    )
    return df.select(*passthrough, inline(array(fields)))


def apply_text_steps(docs: DataFrame, *steps: Mapping[str, Column]) -> DataFrame:
    """Apply `steps` in order and add the last step's columns, replacing columns with the same names in place.

    Each step can reference the `original` text, `text` with nulls as empty strings, and the columns of earlier steps.
    Steps are analyzed separately because Spark's analyzer cannot resolve a single expression nested this deeply.
    """
    input_aliases = {f"_{i}": name for i, name in enumerate(docs.columns)}
    df = docs.select("*", "text", text_or_empty()).toDF(
        *input_aliases, "original", "text"
    )
    for step in steps[:-1]:
        df = df.withColumns(step)
    result_aliases = {f"_result_{i}": name for i, name in enumerate(steps[-1])}
    df = compute_once(df, **dict(zip(result_aliases, steps[-1].values())))
    new_columns = {
        name.lower(): col(alias).alias(name) for alias, name in result_aliases.items()
    }
    columns = [
        new_columns.pop(name.lower(), col(alias).alias(name))
        for alias, name in input_aliases.items()
    ]
    return df.select(*columns, *new_columns.values())


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array."""

    # Appending copies the array, so compute prefix sums within blocks and then across blocks.
    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(transform(blocks, total), lit(0).cast("long")),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def indexes_where(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes where `predicate(value, index)` is true."""
    return array_compact(
        transform(values, lambda value, index: when(predicate(value, index), index))
    )


def count_at_most(values: Column, limits: Column) -> Column:
    """Count the `values` at or below each limit by merging both arrays in one sort. `limits` must be ascending."""
    merged = concat(
        transform(values, lambda value: value.cast("long") * 2),
        transform(limits, lambda limit: limit.cast("long") * 2 + 1),
    )
    limit_positions = indexes_where(
        sort_array(merged), lambda tagged, _: tagged % 2 != 0
    )
    return transform(
        limit_positions, lambda position, limits_before: position - limits_before
    )
