"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickwork.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            conn.read_parquet(str(path)).create_view(name)
    return conn


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    with connect(data_dir) as conn:
        assert_same_tables(df.toArrow(), conn.sql(query).to_arrow_table())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        for actual_row, expected_row in zip(
            actual.to_pylist(), expected.to_pylist(), strict=True
        ):
            assert all(actual_row[name] == expected_row[name] for name in exact_cols), (
                actual_row,
                expected_row,
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
