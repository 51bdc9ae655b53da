"""Atomic sinks: readers never see partial results, and no files are overwritten or deleted."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalink.names import YEAR
from natalink.operators.bounded import collect_bounded, create_local_dataframe
from natalink.operators.columns import union_all
from natalink.operators.packing import unpack
from natalink.runtime.files import Files, escape_glob
from natalink.runtime.scratch import materialize, release_materialized
from natalink.runtime.session import shuffle_partitions

RESULT_FORMATS = ("parquet", "csv")
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_SCHEMA_FILE = "_schema.json"
_BUCKET_COLUMN = "key_bucket"
_PARTITION_KEY_SQL = f"{YEAR} || '/' || {_BUCKET_COLUMN}"


def write_result(df: DataFrame, path: str, result_format: str = "parquet") -> DataFrame:
    """Write a result directory atomically and return the stored data.

    CSV does not support arrays, so packed values are expanded into separate columns and other
    arrays are serialized as JSON.
    """
    if result_format not in RESULT_FORMATS:
        raise ValueError(
            f"The format must be one of {RESULT_FORMATS}, not {result_format!r}"
        )
    files = Files(df.sparkSession)
    with files.staged(path) as staging_path:
        if result_format == "parquet":
            df.write.parquet(staging_path)
        else:
            flat_df = unpack(df)
            array_columns = (
                name for name, dtype in flat_df.dtypes if dtype.startswith("array")
            )
            flat_df = flat_df.withColumns(
                {name: F.to_json(name) for name in array_columns}
            )
            flat_df.write.options(**CSV_OPTIONS).csv(staging_path)
            files.write_bytes(
                f"{staging_path}/{_CSV_SCHEMA_FILE}", flat_df.schema.json().encode()
            )
    return read_result(df.sparkSession, path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by :func:`write_result`, using its stored schema."""
    files = Files(spark)
    schema_file = f"{path}/{_CSV_SCHEMA_FILE}"
    if not files.exists(schema_file):
        return spark.read.parquet(path)
    schema = StructType.fromJson(json.loads(files.read_bytes(schema_file)))
    return spark.read.options(**CSV_OPTIONS).csv(path, schema)


def read_by_year(
    spark: SparkSession, path: str, schema: StructType, years: list[str] | None = None
) -> DataFrame:
    """Read Parquet data partitioned by year, preserving the year's original string value."""
    df = spark.read.schema(schema).parquet(path)
    # Spark reads an empty partition value back as null.
    df = df.withColumn(YEAR, F.coalesce(YEAR, F.lit(""))).select(*schema.names)
    return df if years is None else df.filter(F.col(YEAR).isin(years))


class _VersionedTable:
    """Base class for tables whose numbered manifests map partitions to data directories.

    Each write creates a new directory, then commits a manifest. If a job stops before the commit,
    the previous version remains current. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = Files(spark)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions or aborted jobs, for the caller's retention policy."""
        referenced = set(self._current()["folders"].values())
        folders = self._files.glob(f"{escape_glob(self.path)}/data-*")
        return [folder.path for folder in folders if folder.name not in referenced]

    def _current(self) -> dict:
        manifests = self._files.glob(f"{escape_glob(self.path)}/versions/*.json")
        if not manifests:
            return {"number": 0, "schema": None, "folders": {}}
        return json.loads(self._files.read_bytes(manifests[-1].path))

    def _read(self, parts: Iterable[str] | None, read_folder: Callable) -> DataFrame:
        manifest = self._current()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        requested = set(manifest["folders"] if parts is None else parts)
        partitions_by_path = defaultdict(list)
        for partition, folder in manifest["folders"].items():
            if partition in requested:
                partitions_by_path[f"{self.path}/{folder}"].append(partition)
        dfs = [
            read_folder(self.spark, path, schema, partitions)
            for path, partitions in partitions_by_path.items()
        ]
        return union_all(dfs) if dfs else create_local_dataframe(self.spark, [], schema)

    def _replace(
        self,
        df: DataFrame,
        partition_columns: list[str],
        parts: Iterable[str],
        **metadata,
    ) -> None:
        previous_manifest = self._current()
        version = previous_manifest["number"] + 1
        folder = f"data-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{folder}")
        manifest = {
            "number": version,
            "schema": df.schema.jsonValue(),
            "folders": previous_manifest["folders"] | dict.fromkeys(parts, folder),
            **metadata,
        }
        with self._files.staged(
            f"{self.path}/versions/{version:012d}.json"
        ) as staging_path:
            self._files.write_bytes(staging_path, json.dumps(manifest).encode())


class YearlyTable(_VersionedTable):
    """A Parquet table that supports atomic replacement of one or more year partitions."""

    def years(self) -> list[str]:
        """Return the committed years, including those with no rows."""
        return sorted(self._current()["folders"])

    def read(self, years: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the given years (default: all), unaffected by later writes."""
        return self._read(years, read_by_year)

    def replace_years(self, df: DataFrame, years: Iterable[str]) -> None:
        """Replace the given year partitions with ``df``, leaving other years unchanged."""
        self._replace(df, [YEAR], years)


class KeyedTable(_VersionedTable):
    """A Parquet table with one row per key, partitioned by year and hash bucket.

    The bucket count is fixed by the first write and defaults to the shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path)
        self._buckets = buckets or shuffle_partitions(spark)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return self._read(None, _read_buckets).drop(_BUCKET_COLUMN)

    def upsert(
        self, batch_df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
    ) -> None:
        """Upsert a batch, keeping the latest whole row per key by ``version_columns``.

        Null versions sort as oldest. Only the affected buckets are read and rewritten. The upsert
        is idempotent, and its result does not depend on batch boundaries or order.
        """
        manifest = self._current()
        buckets = manifest.get("buckets", self._buckets)
        bucket_id = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        combined_df = batch_df = materialize(
            batch_df.withColumn(_BUCKET_COLUMN, bucket_id), "batch"
        )
        affected_partitions = [
            partition
            for partition, in collect_bounded(
                batch_df.selectExpr(_PARTITION_KEY_SQL).distinct(), "buckets"
            )
        ]
        if manifest["schema"]:
            combined_df = batch_df.unionByName(
                self._read(affected_partitions, _read_buckets)
            )
        latest_row = F.max_by(
            F.struct(*batch_df.columns), F.struct(*version_columns)
        ).alias("row")
        latest_df = (
            combined_df.groupBy(*keys)
            .agg(latest_row)
            .select("row.*")
            .hint("rebalance", YEAR, _BUCKET_COLUMN)
        )
        self._replace(
            latest_df, [YEAR, _BUCKET_COLUMN], affected_partitions, buckets=buckets
        )
        release_materialized(batch_df)


def _read_buckets(
    spark: SparkSession, path: str, schema: StructType, parts: list
) -> DataFrame:
    return read_by_year(spark, path, schema).filter(
        F.expr(_PARTITION_KEY_SQL).isin(parts)
    )
