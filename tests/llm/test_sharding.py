import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from natalink.llm import queries
from natalink.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    has_shuffle_after_last_join,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 50_000])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    assert (np.sort(permutation(indices)) == indices).all()
    assert (permutation.inverse(permutation(indices)) == indices).all()


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), seed)(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, permuted_a, np.roll(permuted_a, 1), permuted_b]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_permutation_supports_random_access_on_large_domain():
    permutation = FeistelPermutation(5 * 10**12)
    indices = np.array([0, 5 * 10**12 - 1])
    assert (permutation.inverse(permutation(indices)) == indices).all()
    with pytest.raises(ValueError, match="must lie in"):
        permutation(indices + 1)


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark, setting):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "x" * 10**6),
        (2, "same"),
        (2, "same"),
    ]
    docs = make_documents_df(spark, rows + [(7, f"one key {n}") for n in range(30)])
    docs = with_conflicting_columns(docs, "shard slot order position copies row")
    sharded = assign_shards(docs, 5)
    assert not has_shuffle_after_last_join(sharded)
    assert_same_rows(
        sharded.drop("row_number", "shard", "slot"), docs.drop("shard", "slot")
    )
    assert_same_rows(
        sharded.select("shard", "slot"), [(n % 5, n // 5) for n in range(36)]
    )
    expected = rows_of(sharded)
    setting("spark.sql.shuffle.partitions", "7")
    setting("spark.sql.adaptive.enabled", "false")
    assert_same_rows(assign_shards(docs.repartition(2), 5), expected)


def test_handles_empty_and_single_row_inputs(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    single_doc = make_documents_df(spark, [(1, "a")]).withColumn(
        "tags", F.expr("map('k', 1)")
    )
    assert_same_rows(
        assign_shards(single_doc, 4, key="text").select("shard", "slot"), [(0, 0)]
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(make_documents_df(spark, [(n, "a") for n in range(20)]), 2)
    write_shards(sharded, str(tmp_path / "shards"), rows_per_part=4)
    parts = sorted((tmp_path / "shards/shard=1").glob("part=*/*.parquet"))
    slots = [pq.ParquetFile(part).read()["slot"].to_pylist() for part in parts]
    assert slots == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_shard_and_slot_are_derived_from_row_number(spark, tiny):
    docs = rows_of(
        queries.read_table(spark, tiny, "documents").select("doc_id", "text")
    )
    positions = FeistelPermutation(len(docs))(np.arange(len(docs))).tolist()
    expected = [
        (
            doc_id,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "rows",
            pos % 16,
            pos // 16,
            None,
            n,
        )
        for n, ((doc_id, text), pos) in enumerate(zip(docs, positions))
    ]
    assert_same_rows(queries.document_shards(spark, tiny), expected)
    assert np.ptp(list(Counter(row[4] for row in expected).values())) <= 1
