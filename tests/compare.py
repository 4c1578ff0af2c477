"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stintwise.queries import equivalent_sql

TOLERANCE = 1e-9


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalise_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and make every column nullable."""
    fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows: Iterable[Sequence], float_indices: set[int]) -> list[Sequence]:
    """Sort by the non-float columns first, so that floating-point error can't misalign the compared rows."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values, [
            -math.inf if row[index] is None or math.isnan(row[index]) else row[index]
            for index in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-13, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: Sequence[Sequence],
    expected: Sequence[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_indices = {
        index
        for row in expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_indices),
        _sort_rows(expected, float_indices),
        strict=True,
    ):
        mismatches = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b, tolerance)
        ]
        assert not mismatches, f"(column, got, expected) = {mismatches} in {actual_row}"


def assert_matches_sql(frame: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's schema and rows match the result of running the named SQL file in DuckDB."""
    actual = _normalise_table(frame.toArrow())
    with connect(data_dir) as connection:
        expected = _normalise_table(
            connection.sql(equivalent_sql(query_name)).to_arrow_table()
        )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema} differs from {expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
