"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalink.functions.cells import quoted
from natalink.llm.text import slice_texts_by_bytes
from natalink.runtime.files import Files
from natalink.runtime.scratch import materialize
from natalink.runtime.session import ship_package, shuffle_partitions

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

HOT_KEY_ROWS = 100_000
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a public vocabulary. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Save a model as plain arrays in a new NPZ file, so that loading it never executes code."""
    buffer, files = io.BytesIO(), Files(spark)
    np.savez_compressed(buffer, **arrays)
    with files.staged(path) as staging_path:
        files.write_bytes(staging_path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(
        io.BytesIO(Files(spark).read_bytes(path)), allow_pickle=False
    ) as arrays:
        return dict(arrays)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name), F.lit("")))


def document_ref(key: str, text: str) -> Column:
    """Build a document join key that also works with null or duplicate ids."""
    return F.struct(
        column(key).alias("id"), F.xxhash64(text_or_empty(text)).alias("text_hash")
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def salt(spark: SparkSession, *columns: Column | str) -> Column:
    """Hash ``columns`` to a salt in [0, shuffle partitions), deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(shuffle_partitions(spark))).cast("int")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, which has few rows per key, salting to mitigate skew.

    The salt is derived from ``salt_by``. Each lookup row is replicated only to the salts that occur
    for its key, so rare keys add little overhead. ``skewed_df`` is read twice.
    """
    salted_df = skewed_df.withColumn("_salt", salt(skewed_df.sparkSession, salt_by))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def build_hot_key_predicate(
    key_counts: DataFrame, key: str, size: str
) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    The predicate only affects how work is distributed, so false positives are harmless.
    """
    hot_keys = (
        key_counts.filter(F.col(size) > HOT_KEY_ROWS)
        .orderBy(F.desc(size))
        .limit(MAX_HOT_KEYS)
    )
    hashes = [row[0] for row in hot_keys.select(F.xxhash64(key)).collect()]
    return F.xxhash64(key).isin(hashes) if hashes else None


def select_first_row_per_key(
    packed_df: DataFrame, wanted: DataFrame, key: str, order_by: Column
) -> DataFrame:
    """Select and unpack the first row by ``order_by`` for each ``key`` in ``wanted``.

    ``packed_df`` is the output of :func:`pack_rows`. ``wanted.size`` is an upper bound on each
    key's row count. Hot keys are pre-aggregated to one row per task before the shuffle.
    """
    if (is_hot := build_hot_key_predicate(wanted, key, "size")) is not None:
        first_hot_rows = (
            packed_df.filter(is_hot)
            .groupBy(key)
            .agg(F.min_by("row", F.struct(order_by)).alias("row"))
        )
        packed_df = packed_df.filter(~is_hot).unionByName(first_hot_rows)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    ranked_df = packed_df.join(wanted, key, "left_semi").withColumn("copy", row_number)
    return ranked_df.filter("copy = 1").select("row.*")


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch and flatten the resulting batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (out for b in batches for out in function(b)), schema
    )


def apply_text_udf(
    spark: SparkSession,
    text: str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``function`` as an Arrow UDF to chunks of a few megabytes, never splitting a text."""
    ship_package(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (function(texts[chunk]) for chunk in slice_texts_by_bytes(texts))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def pack_rows(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Pack each row into a ``row`` struct, alongside a struct join key.

    The key is cast to the nullable type it would have in a materialized table. Otherwise the join
    would add an implicit cast, and a window over the same key would trigger a second shuffle.
    """
    nullable_type = df.select(key).schema.toNullable()[0].dataType
    return df.select(F.struct("*").alias("row"), key.cast(nullable_type).alias(name))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    return unpack_rows(df.select(F.struct("*").alias("row"), struct.alias("added")))


def unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs. ``added`` takes precedence on name collisions.

    Operators pack the caller's row into a struct so its column names cannot collide with theirs.
    """
    added_names = packed_df.schema["added"].dataType.names
    replaced_names = {name.lower() for name in added_names}
    if all(
        name.lower() in replaced_names
        for name in packed_df.schema["row"].dataType.names
    ):
        return packed_df.select("added.*")
    remaining_fields = F.col("row").dropFields(*map(quoted, added_names))
    return packed_df.select(remaining_fields.alias("row"), "added").select(
        "row.*", "added.*"
    )
