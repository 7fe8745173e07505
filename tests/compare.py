"""Helpers for comparing a job's result with a DuckDB reference query over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(source: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(source, sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as tuples sorted in ascending order, nulls first."""
    return sorted(
        _to_tuples(df.toArrow()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert equal column names, types and row multisets, comparing floats to 12 significant digits."""
    actual = df.toArrow()
    expected = run_sql(source, sql)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    extra = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in _to_tuples(table)
    )
