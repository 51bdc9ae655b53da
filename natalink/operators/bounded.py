"""Helpers for small DataFrames, with size checks for collects and broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result to the driver, raising rather than truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count and byte size, measured as text, are within broadcast limits."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    n_rows, n_bytes = (
        df.limit(MAX_BROADCAST_ROWS + 1).agg(F.count("*"), F.sum(row_bytes)).first()
    )
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation of known size that Spark can read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
