import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from natalink.llm.frames import salted_join, with_struct_fields
from natalink.llm.text import (
    MemoizedFunction,
    hash_strings,
    pack_arrays,
    slice_by_size,
    split_words,
    unpack_arrays,
)
from tests.llm.corpora import words
from tests.support import assert_same_rows, frame


def test_hash_depends_only_on_full_string_content():
    strings = ["", "\0", "a", "a\0", "abcdefgh", "abcdefghé"]
    strings += ["12345678abcdefgh", "abcdefgh12345678"]
    strings += ["x" * 5000 + suffix for suffix in "ab"] + sorted(set(words(0, 50_000)))
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert (hash_strings(pa.array(strings[::-1])[3:]) == hashes[::-1][3:]).all()
    assert len(hash_strings(pa.array([], pa.string()))) == 0


def test_split_words_returns_alphanumeric_tokens():
    texts = pa.array([" L'Été,\n12\N{NO-BREAK SPACE}x ", "", "?!"])
    assert split_words(texts).to_pylist() == [["l", "été", "12", "x"], [], []]


def test_slice_by_size_covers_all_rows_without_splitting_any():
    assert list(slice_by_size(np.array([4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


def test_packed_arrays_round_trip():
    values, lengths = unpack_arrays(
        pack_arrays(np.arange(6.0), np.array([1, 0, 5]))[1:], np.float64
    )
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3, 4, 5], [0, 5])


def test_memoized_function_is_correct_after_cache_eviction():
    cache_misses = []

    def upper(strings):
        cache_misses.extend(strings.to_pylist())
        return pc.utf8_upper(strings)

    cached_upper = MemoizedFunction(upper, limit=400)
    for seed in (0, 1, 0):
        strings = ["the", *words(seed, 100), "the"]
        assert cached_upper(pa.array(strings)).to_pylist() == [
            word.upper() for word in strings
        ]
    assert cache_misses.count("the") == 1 and cache_misses.count(strings[-2]) == 2


def test_salted_join_spreads_hot_key_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("IF(id < 2900, 0, nullif(id, 2999))")
    )
    lookup_df = frame(
        spark, [(0, "hot"), (2950, "cold"), (7, "unused")], "key long, value string"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_with_struct_fields_replaces_only_same_named_columns(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS twice, 3 AS twice, 4 AS SCORE, 5 AS row, 6 AS added"
    )
    result_df = with_struct_fields(df, F.struct(F.lit(9).alias("score")))
    assert result_df.columns == ["a.b", "twice", "twice", "row", "added", "score"]
    assert tuple(result_df.first()) == (1, 2, 3, 5, 6, 9)
    assert with_struct_fields(
        df.select("SCORE"), F.struct(F.lit(9).alias("score"))
    ).first() == (9,)
