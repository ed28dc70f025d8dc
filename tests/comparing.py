"""Helpers for comparing Spark results against DuckDB."""

from math import isclose, isnan
from pathlib import Path
from string import Template

import duckdb
import pyarrow as pa

from playlake.sources.archive import ARCHIVE_TABLES
from playlake.sql_twins import load_statements

STATEMENTS = load_statements()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ARCHIVE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement and return its sorted rows. `${name}` expands to the library's statement of that name."""
    subqueries = {name: f"({sql})" for name, sql in STATEMENTS.items()}
    return to_sorted_tuples(
        run_sql(data_dir, Template(statement).substitute(subqueries))
    )


def to_sorted_tuples(data) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table in canonical order, with timestamps as epoch milliseconds."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sort_rows(
        zip(*(_normalize_timestamps(column).to_pylist() for column in table.columns))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point noise cannot reorder them."""
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in sorted(row, key=lambda v: isinstance(v, float))
        ],
    )


def assert_same_table(df, expected: pa.Table) -> None:
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not all(map(_values_match, got, wanted))
    ]
    assert not mismatches, f"got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-11) or (isnan(got) and isnan(wanted))
    return got == wanted


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("ms")).cast(pa.int64())
        if pa.types.is_timestamp(column.type)
        else column
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
