"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

Rows are numbered in key order. Row ``i`` maps to position ``p = permutation(i)``, which is slot
``p // num_shards`` of shard ``p % num_shards``. No random ordering needs to be sorted or stored:
the row count and seed are enough to compute the mapping in either direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalink.llm.frames import (
    column,
    build_hot_key_predicate,
    pack_rows,
    salt,
    stored,
    unpack_rows,
    with_struct_fields,
)
from natalink.llm.text import GOLDEN_GAMMA, mix64
from natalink.operators.running import running_totals
from natalink.runtime.session import ship_package

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random bijection of ``range(size)`` (Black and Rogaway, 2002).

    The network's domain size is rounded up to a power of four. Out-of-range outputs are permuted
    again until they are in range ("cycle walking"), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._round_keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = mix64(np.full(ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(seeds + GOLDEN_GAMMA * np.arange(1, ROUNDS + 1, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, -(-(self.size - 1).bit_length() // 2))
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        # Undoing the last swap makes the network its own inverse under reversed keys.
        return (right << half_bits) | left

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie in range({self.size})")
        values = self._network(values, round_keys)
        while (out_of_range := np.flatnonzero(values >= self.size)).size:
            values[out_of_range] = self._network(values[out_of_range], round_keys)
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, never on partitioning. Null keys sort first, and a content hash breaks
    ties between equal keys. Duplicate rows each get a slot. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(df.sparkSession)
    rows, counts = _add_sort_keys(df, key)
    permutation = FeistelPermutation(counts.agg(F.sum("copies")).first()[0] or 0, seed)

    @F.arrow_udf("long")
    def permute_row_numbers(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation(numbers.to_numpy()))

    duplicate_rank = F.row_number().over(Window.partitionBy("order").orderBy("order"))
    numbered_rows = rows.join(
        running_totals(counts, [], ["order"], ["copies"]), "order"
    ).select("row", (F.col("running_copies") - duplicate_rank).alias("row_number"))
    shard_assignment = F.struct(
        "row_number",
        F.expr(f"int(position % {num_shards})").alias("shard"),
        F.expr(f"position div {num_shards}").alias("slot"),
    )
    permuted_rows = numbered_rows.withColumn(
        "position", permute_row_numbers("row_number")
    )
    return unpack_rows(permuted_rows.select("row", shard_assignment.alias("added")))


def _add_sort_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its sort key ``order``, and materialized ``copies`` counts per key.

    Duplicate rows are interchangeable, so hot keys are salted arbitrarily to spread row numbering
    across tasks. The salted rows are materialized so that every later read sees the same salts.
    """

    def count_by_sort_key(rows: DataFrame) -> DataFrame:
        return stored(
            rows.groupBy("order").agg(F.count("*").alias("copies")), "row-counts"
        )

    content_hash = F.xxhash64(F.struct("*").cast("string")).alias("content")
    sort_key = F.struct(column(key).alias("key"), content_hash, F.lit(0).alias("part"))
    rows = pack_rows(df, sort_key, "order")
    counts = count_by_sort_key(rows)
    if (is_hot_key := build_hot_key_predicate(counts, "order", "copies")) is None:
        return rows, counts
    salt_value = salt(df.sparkSession, F.monotonically_increasing_id())
    salted_rows = rows.filter(is_hot_key).withColumn(
        "order", F.col("order").withField("part", salt_value)
    )
    rows = rows.filter(~is_hot_key).union(stored(salted_rows, "repeated-rows"))
    return rows, count_by_sort_key(rows)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write Parquet partitions ``shard=<s>/part=<slot div rows_per_part>``, each sorted by slot.

    A shard is written by as many tasks as it has parts.
    """
    parts_df = with_struct_fields(
        sharded_df, F.struct(F.expr(f"slot div {rows_per_part}").alias("part"))
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
