"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, ignoring order but preserving duplicates."""
    columns = [map(_to_hashable, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the SQL result have the same column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"
