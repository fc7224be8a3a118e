"""Helpers for checking job output against independent DuckDB and NumPy reference results."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in sort_keys:
        assert pc.is_null(actual[name]).equals(pc.is_null(expected[name])), name
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].drop_null().to_numpy(),
                expected[name].drop_null().to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fit_reference_least_squares(
    train: pd.DataFrame, features: list[str], label: str
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit least squares with an intercept and return a predictor. Null features count as 0."""
    feature_values = train[features].fillna(0).astype(float)
    mean = feature_values.mean()
    scale = feature_values.std().replace(0, 1)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return ((df[features].fillna(0) - mean) / scale).assign(constant=1.0).to_numpy()

    weights, *_ = np.linalg.lstsq(build_design_matrix(train), train[label])
    return lambda df: build_design_matrix(df) @ weights


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
