"""Tests for skewed tables dominated by rows that are identical in every column, including the ID."""

import pytest
from pyspark.sql import functions as F

from natalink.llm import frames, sharding
from natalink.llm.exact_dedup import drop_exact_duplicates
from tests.llm.corpora import make_documents_df, executed_plan, random_text
from tests.support import assert_same_rows, frame, rows_of

DISTINCT_ROWS = [
    (None, None),
    *((doc_id, random_text(doc_id, 8)) for doc_id in range(60)),
]
ROWS = DISTINCT_ROWS + DISTINCT_ROWS[:2] * 80


@pytest.fixture
def few_rows_are_hot(monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 30)


def test_splitting_hot_keys_preserves_slot_assignments(spark, monkeypatch):
    docs = make_documents_df(spark, ROWS)
    expected = rows_of(sharding.assign_shards(docs, 4))
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 30)
    assert_same_rows(sharding.assign_shards(docs, 4), expected)
    _, counts = sharding._add_sort_keys(docs, "doc_id")
    assert counts.agg(F.max("copies")).first()[0] <= 30


def test_duplicates_are_preaggregated_before_shuffle(spark, few_rows_are_hot):
    packed = frames.pack_rows(make_documents_df(spark, ROWS), F.struct("doc_id"), "key")
    sizes = frame(spark, [(None, 81), (0, 81), (5, 1)], "doc_id long, size long")
    target_keys = sizes.select(F.struct("doc_id").alias("key"), "size")
    actual = frames.select_first_row_per_key(packed, target_keys, "key", F.col("key"))
    assert "partial_min_by" in executed_plan(actual)
    assert_same_rows(actual, [row for row in DISTINCT_ROWS if row[0] in (None, 0, 5)])


def test_exact_dedup_keeps_one_copy_of_each_row(spark, few_rows_are_hot):
    assert_same_rows(
        drop_exact_duplicates(make_documents_df(spark, ROWS)), DISTINCT_ROWS
    )
