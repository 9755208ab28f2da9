"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats are compared with a tolerance; null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        t.sort_by([(field.name, "ascending") for field in sort_fields])
        for t in (actual, expected)
    )
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            is_equal = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = (
                [True]
                if actual_col.equals(expected_col)
                else [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(np.logical_not(is_equal))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, such as {actual.take(mismatches[:1]).to_pylist()} "
            f"instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]
