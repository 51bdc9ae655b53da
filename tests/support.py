"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from natalink.operators.bounded import create_local_dataframe


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame with several partitions, so tests cannot rely on row order."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def make_examples_df(spark: SparkSession, cohorts: dict) -> DataFrame:
    """Create examples from ``{cohort: (feature matrix, labels)}``, using row numbers as IDs."""
    rows = [
        (cohort, row_id, int(label), list(map(float, features)))
        for cohort, (matrix, labels) in cohorts.items()
        for row_id, (features, label) in enumerate(zip(matrix, labels, strict=True))
    ]
    return frame(
        spark, rows, "cohort int, row_id long, bajo_peso int, features array<double>"
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB statement with the folder's Parquet tables registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return pa.table(conn.sql(sql))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by value for a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a 1e-9 tolerance."""
    actual_rows = rows_of(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = rows_of(expected) if is_table else sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(
            left, right
        ), f"{left} != {right} among {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value


def _is_close(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
