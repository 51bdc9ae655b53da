import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from natalink.operators import bounded, joins, lookup
from natalink.operators.bounded import collect_bounded
from natalink.operators.columns import select_present, union_tagged
from natalink.operators.dedupe import (
    collapse_copies,
    dedupe_ignoring,
    first_per_key,
    observe_dedup_counts,
)
from natalink.operators.joins import Side, join_dimension, join_exists_flag, join_sides
from natalink.operators.packing import assemble_array, pack, packed_columns, unpack
from natalink.operators.running import (
    running_totals,
    running_totals_by_value,
    with_position,
)
from tests.support import assert_same_rows, frame


def make_keyed_df(spark, value_col, key_counts):
    keys = Counter(key_counts).elements()
    rows = [(key, i) for i, key in enumerate(keys)]
    return frame(spark, rows, f"k string, {value_col} long")


@pytest.mark.parametrize(
    "kinds", [("inner", "left"), ("left", "inner"), ("full", "full")]
)
def test_skew_joins_match_plain_joins(spark, small_keys_are_hot, kinds):
    base = make_keyed_df(
        spark, "a", {"both": 7, "left": 20, "alone": 9, "right": 1, "cold": 1, None: 8}
    )
    first = make_keyed_df(
        spark, "b", {"both": 4, "left": 2, "right": 11, "orphan": 10, "new": 5, None: 5}
    )
    second = make_keyed_df(
        spark, "c", {"both": 4, "new": 2, "alone": 1, "cold": 2, "last": 6, None: 1}
    )
    joined = join_sides(
        base, [Side(first, ["k"], kinds[0]), Side(second, ["k"], kinds[1])]
    )
    assert_same_rows(
        joined, base.join(first, "k", kinds[0]).join(second, "k", kinds[1])
    )


@pytest.mark.parametrize("hot_side", ["a", "b"])
def test_hot_key_is_spread_across_partitions(
    spark, small_keys_are_hot, setting, hot_side
):
    setting("spark.sql.adaptive.enabled", "false")
    base, side = (
        make_keyed_df(spark, name, {"hot": 4000 if name == hot_side else 1})
        for name in "ab"
    )
    joined = join_sides(base, [Side(side, ["k"], "full")])
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2200


def test_null_keys_are_spread_across_partitions(spark, small_keys_are_hot, setting):
    setting("spark.sql.adaptive.enabled", "false")
    side = Side(make_keyed_df(spark, "b", {None: 4000}), ["k"], "full")
    joined = join_sides(make_keyed_df(spark, "a", {None: 1}), [side])
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4001 and max(partition_sizes) < 2200


def test_hot_key_is_spread_across_partitions_after_deduplication(
    spark, small_keys_are_hot, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    spouses = make_keyed_df(spark, "b", {"x": 4000}).withColumn("b", F.col("b") % 2000)
    side = Side(spouses, ["k"], collapse=collapse_copies)
    joined = join_sides(make_keyed_df(spark, "a", {"x": 1}), [side])
    assert_same_rows(joined, [("x", 0, b, 2) for b in range(2000)])
    assert (
        max(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1100
    )


def test_join_multiplies_duplicate_counts_and_keeps_base_row_number(spark):
    schema = "k string, row_no long, n_copies long"
    base = frame(spark, [("x", 1, 2), ("y", 2, 5)], schema)
    side = frame(spark, [("x", 9, 3)], schema)
    joined = join_sides(base, [Side(side, ["k"]), Side(side, ["k"])])
    assert_same_rows(joined, [("x", 1, 18.0), ("y", 2, 5.0)])


def test_full_join_after_inner_join_raises(spark):
    df = make_keyed_df(spark, "a", {"x": 1})
    with pytest.raises(ValueError, match="Full joins"):
        join_sides(df, [Side(df, ["k"], "inner"), Side(df, ["k"], "full")])


def test_join_exists_flag_does_not_duplicate_rows(spark):
    women = make_keyed_df(spark, "a", {"x": 1, "y": 1, None: 1})
    siblings = make_keyed_df(spark, "b", {"x": 3, None: 1})
    flagged = join_exists_flag(women, siblings, ["k"], "flag")
    assert_same_rows(flagged, [("x", 0, 1), ("y", 1, 0), (None, 2, 0)])


@pytest.mark.parametrize(
    "limit, size", [("MAX_BROADCAST_ROWS", 2), ("MAX_BROADCAST_BYTES", 12)]
)
def test_dimension_over_broadcast_limit_is_shuffled(
    spark, monkeypatch, setting, capsys, limit, size
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = make_keyed_df(spark, "a", {"x": 2})
    dimension = make_keyed_df(spark, "b", {"x": 1, "y": 1})
    for threshold, expect_broadcast in ((size, True), (size - 1, False)):
        monkeypatch.setattr(bounded, limit, threshold)
        joined = join_dimension(facts, dimension, ["k"], "inner")
        joined.explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
        assert_same_rows(joined, [("x", 0, 0), ("x", 1, 0)])


@pytest.mark.parametrize("entries, size", [(64, 1 << 20), (0, 1 << 20), (0, 0)])
def test_decode_with_inline_broadcast_and_shuffle_lookups(
    spark, monkeypatch, entries, size
):
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", entries)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", size)
    codebook = frame(
        spark, [("q", 2, "two"), ("other", 8, "no")], "q string, c long, l string"
    )
    rows = [(2, "2.0", 2), (8, "s/d", 8), (None, None, None)]
    answers = frame(spark, rows, "a long, b string, c long")
    questions = {"a": "q", "b": "q", "c": "unlisted"}
    decoded = lookup.decode(
        answers, lookup.Lookup(codebook, questions.values()), questions
    )
    assert_same_rows(
        decoded, [("two", "two", "2"), ("8", "s/d", "8"), (None, None, None)]
    )


def test_dedupe_keeps_preferred_row_and_counts_duplicates(spark):
    rows = [(3, None, 1), (1, None, 1), (2, 1, None), (5, 1, 1), (4, 1, 1)]
    deduped = dedupe_ignoring(
        frame(spark, rows, "id long, a long, b long"), ["id"], ["id"]
    )
    expected = [(1, None, 1, 2), (2, 1, None, 1), (4, 1, 1, 2)]
    assert_same_rows(deduped, expected)
    assert_same_rows(dedupe_ignoring(deduped, ["id"], ["id"]), expected)
    observation = Observation()
    observe_dedup_counts(deduped, observation).collect()
    assert observation.get == {"rows_before": 5, "rows_after": 3, "columns": 3}


def test_first_per_key_keeps_first_record_with_null_value(spark):
    records = frame(
        spark, [("x", 2, 5), ("x", 1, None), (None, 3, 7)], "k string, n long, v long"
    )
    assert_same_rows(first_per_key(records, ["k"], "n"), [("x", None)])


def test_packing_round_trips_and_resolves_columns_by_name(spark):
    df = frame(
        spark, [("x", 10**15 - 1, 0.5), ("y", None, 2.0)], "k string, b long, a double"
    )
    packed = pack(df, ["k"], "numbers")
    assert packed_columns(packed) == {"numbers": ["a", "b"]}
    assert unpack(packed, df.columns).dtypes == df.dtypes
    assert_same_rows(unpack(packed, df.columns), df)

    joined = make_keyed_df(spark, "aa", {"y": 1, "z": 1}).join(packed, "k", "left")
    repacked = pack(joined, ["b"], "rest", drop=["k"])
    assert_same_rows(repacked, [(None, [2.0, 0.0]), (None, [None, 1.0])])
    with pytest.raises(ValueError, match="lacks column c"):
        assemble_array(packed, ["a", "c"])


def test_union_tagged_aligns_columns_by_name(spark):
    unioned = union_tagged(
        {"one": make_keyed_df(spark, "a", "x"), "two": make_keyed_df(spark, "b", "y")},
        "tag",
    )
    assert_same_rows(
        select_present(unioned, ["tag", "absent", "b"]), [("one", None), ("two", 0)]
    )


def test_collect_bounded_raises_over_limit(spark):
    assert len(collect_bounded(spark.range(3), "ids", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 2 ids"):
        collect_bounded(spark.range(3), "ids", limit=2)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_partitions(spark, setting, descending):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, rows, expected = random.Random(1), [], []
    for group, size in (("large", 900), ("single", 1), (None, 40)):
        values = [value / 7 for value in rng.sample(range(-999, 999), size)]
        values.sort(reverse=descending)
        amounts = rng.choices(range(5), k=size)
        for value, amount, running_total in zip(values, amounts, accumulate(amounts)):
            rows.append((group, value, amount))
            expected.append((group, value, amount, running_total, sum(amounts)))
    df = frame(spark, rows, "g string, v double, n long")
    assert_same_rows(
        running_totals_by_value(df, ["g"], "v", ["n"], descending), expected
    )
    order_by = [F.desc("v") if descending else "v"]
    assert_same_rows(running_totals(df, ["g"], order_by, ["n"]), expected)


def test_with_position_gives_ties_the_same_rank(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(2).choices(range(30), k=200)
    ranked = with_position(frame(spark, zip(values), "v long"), [F.desc("v")])
    assert_same_rows(
        ranked, [(v, 1 + sum(other > v for other in values)) for v in values]
    )
