"""Exact deduplication that avoids partition skew when one text dominates the corpus.

Duplicates are aggregated in three stages: within each Arrow batch, within each (digest, salt)
group, and across the salts of each digest. Every stage compares full texts. The digest is only used
for partitioning, so a hash collision cannot merge different texts.

Texts are shuffled once. A salt's representative row carries its text into the final stage only if
the same digest occurs in another salt, since otherwise there is nothing to compare it with.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from natalink.llm.frames import (
    column,
    map_batches,
    select_first_row_per_key,
    pack_rows,
    salt,
    stored,
    text_or_empty,
)

# Matches runs of ASCII whitespace, except single spaces, which are already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts of any length are duplicates if they are identical after collapsing each run of ASCII
    whitespace to one space. Null is treated as empty. Exactly one row with the smallest key is kept
    per group, even if rows or keys are duplicated. Null keys sort last. Other columns are ignored,
    and empty input returns no rows.
    """
    normalized_df = docs.select(
        column(key).alias("id"), _normalize_whitespace(text).alias("content")
    )
    batch_groups = _aggregate_within_batches(normalized_df).withColumn(
        "digest", digest(F.col("content"))
    )
    multi_salt_digests = _find_multi_salt_digests(
        normalized_df.select("id", digest(F.col("content")).alias("digest"))
    )
    salted_df = stored(
        _aggregate_within_salts(batch_groups, multi_salt_digests), "salted-copies"
    )
    groups = _aggregate_across_salts(salted_df.filter("wins_salt"))
    members = salted_df.select("digest", "salt", "variant", "wins_salt", "ids")
    return (
        members.join(groups, ["digest", "salt", "variant"])
        .select("*", F.posexplode("ids").alias("place", "id"))
        .select(
            F.col("id").alias(key),
            "keep_id",
            "group_size",
            F.expr("place = 0 AND wins_salt AND wins_group").alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""

    def build_join_key(digest: Column) -> Column:
        return F.struct(column(key).alias("id"), digest.alias("digest"))

    retained_keys = stored(
        find_exact_duplicates(docs, key, text).filter("kept"), "kept-copies"
    )
    retained_keys = retained_keys.select(
        build_join_key(F.col("digest")).alias("identity"), F.expr("group_size AS size")
    )
    packed_df = pack_rows(
        docs, build_join_key(sha256(_normalize_whitespace(text))), "identity"
    )
    return select_first_row_per_key(
        packed_df, retained_keys, "identity", F.col("row")[text]
    )


def _normalize_whitespace(text: str) -> Column:
    return F.regexp_replace(text_or_empty(text), _WHITESPACE_PATTERN, " ")


def _aggregate_within_batches(df: DataFrame) -> DataFrame:
    """Group each batch by text and collect the sorted ids, without a shuffle."""

    def aggregate_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        groups = (
            pa.table(batch)
            .group_by("content", use_threads=False)
            .aggregate([("id", "list")])
        )
        return groups.select(["content", "id_list"]).to_batches()

    id_type = df.schema["id"].dataType.simpleString()
    batch_groups = map_batches(
        df, aggregate_batch, f"content string, id_list array<{id_type}>"
    )
    return batch_groups.select("content", F.array_sort("id_list").alias("ids"))


def _find_multi_salt_digests(digests: DataFrame) -> DataFrame:
    """Return the (digest, salt) pairs for digests that span multiple salts."""
    salts = digests.select(
        "digest", salt(digests.sparkSession, "id").alias("salt")
    ).distinct()
    has_multiple_salts = F.count("*").over(Window.partitionBy("digest")) > 1
    return salts.withColumn("contested", has_multiple_salts).filter("contested")


def _aggregate_within_salts(
    batch_groups: DataFrame, multi_salt_digests: DataFrame
) -> DataFrame:
    """Assign each distinct text in a (digest, salt) group a variant id and a representative row."""
    salted_df = batch_groups.withColumn("first_id", F.col("ids")[0])
    salted_df = salted_df.withColumn(
        "salt", salt(batch_groups.sparkSession, "first_id")
    )
    salt_window = Window.partitionBy("digest", "salt").orderBy("content")
    variant_window = Window.partitionBy("digest", "salt", "variant").orderBy(
        F.asc_nulls_last("first_id")
    )
    ranked_df = salted_df.join(multi_salt_digests, ["digest", "salt"], "left").select(
        "digest",
        "salt",
        "ids",
        "first_id",
        F.dense_rank().over(salt_window).alias("variant"),
        F.when(F.col("contested"), F.col("content")).alias("contested_content"),
    )
    is_representative = F.row_number().over(variant_window) == 1
    return ranked_df.withColumns(
        {
            "wins_salt": is_representative,
            "salt_size": F.sum(F.size("ids")).over(_unbounded_window(variant_window)),
            "content": F.when(is_representative, F.col("contested_content")),
        }
    ).drop("contested_content")


def _aggregate_across_salts(representatives: DataFrame) -> DataFrame:
    """Merge the per-salt aggregates. Even a heavily duplicated text has at most one row per salt."""
    group_window = Window.partitionBy("digest", "content").orderBy(
        F.asc_nulls_last("first_id"), "salt"
    )
    return representatives.select(
        "digest",
        "salt",
        "variant",
        F.min("first_id").over(_unbounded_window(group_window)).alias("keep_id"),
        F.sum("salt_size").over(_unbounded_window(group_window)).alias("group_size"),
        (F.row_number().over(group_window) == 1).alias("wins_group"),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
