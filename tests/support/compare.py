"""Helpers for comparing tables regardless of row order."""

import functools
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def column(df: DataFrame, name: str, order_by: str = "component") -> np.ndarray:
    return np.array(df.toArrow().sort_by(order_by)[name].to_pylist())


@functools.cache
def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], atol: float = 1e-9
):
    """Assert that rows match in any order, with a tolerance only for floats and float arrays."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    float_cols = {
        k for row in actual + expected for k, v in row.items() if _is_inexact(v)
    }

    def non_float_values(row: dict) -> list:
        return [(row[k] is not None, row[k]) for k in sorted(row.keys() - float_cols)]

    actual, expected = sorted(actual, key=non_float_values), sorted(
        expected, key=non_float_values
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert non_float_values(actual_row) == non_float_values(expected_row)
    for name in float_cols:
        actual_layout, actual_row = _flatten(actual, name)
        expected_layout, expected_row = _flatten(expected, name)
        assert actual_layout == expected_layout, name
        np.testing.assert_allclose(
            actual_row, expected_row, rtol=1e-9, atol=atol, err_msg=name
        )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str):
    assert_same_rows(df, run_sql(data_dir, query).to_pylist())


def _is_inexact(value) -> bool:
    return isinstance(value, float | list | np.ndarray)


def _flatten(rows: list[dict], name: str) -> tuple[list, np.ndarray]:
    """Return a column's per-row shapes and null positions, and its values as one flat array."""
    layouts, arrays = [], []
    for row in rows:
        values = np.array(row[name], dtype=float)
        is_null = np.isnan(values).any() and np.equal(row[name], None)
        layouts.append((values.shape, np.flatnonzero(is_null).tolist()))
        arrays.append(values.ravel())
    return layouts, np.concatenate(arrays)
