"""Persist intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from natalink.runtime.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            shared_dir = Files(spark).make_temporary_folder(
                tempfile.gettempdir(), "natalink"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application exits."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        app_dir = Files(spark).make_temporary_folder(
            get_shared_folder(spark), "natalink"
        )
        _application_folders.setdefault(sc, app_dir)
    return f"{_application_folders[sc]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet once and return a DataFrame that reads it back.

    Downstream jobs benefit from column pruning, and the planner gets accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize_by_key(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``keys`` so joins on them do not reshuffle ``df``."""
    spark = df.sparkSession
    table_name = f"natalink_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, prefix))
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved the bucketing metadata, so drop the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`; ignore any others."""
    for df in dfs:
        if path := _table_paths.pop(df, None):
            Files(df.sparkSession).remove_folder(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Cheaper than :func:`materialize` for a narrow table read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
