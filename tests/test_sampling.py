from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from natalink.operators import sampling
from natalink.queries import sampling as queries
from tests.support import frame, rows_of


def make_strata_df(spark, sizes):
    return frame(spark, enumerate(Counter(sizes).elements()), "id long, label long")


def tally(df, *columns):
    return Counter(rows_of(df.select(*columns)))


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1), st.fractions(0, 1))
def test_quotas_are_proportional_and_sum_to_total(sizes, fraction):
    total = int(fraction * sum(sizes))
    quotas = sampling.allocate_proportionally(dict(enumerate(sizes)), total)
    assert sum(quotas.values()) == total
    assert all(
        quotas[i] - total * size // sum(sizes) in (0, 1) for i, size in enumerate(sizes)
    )


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 70, 1: 20, None: 10}, {0: 21, 1: 6, None: 3}),
        ({2: 1, 1: 1, 0: 1, 3: 1}, {0: 1, 1: 1}),
    ],
)
def test_stratified_split_meets_quotas(spark, sizes, quotas):
    split_df = sampling.stratified_split(
        make_strata_df(spark, sizes), ["label"], ["id"]
    )
    assert tally(split_df.filter("split = 'test'"), "label") == {
        (k,): n for k, n in quotas.items()
    }
    assert split_df.count() == sum(sizes.values())


def test_fold_sizes_are_balanced_per_class_and_overall(spark):
    folds_df = sampling.stratified_folds(
        make_strata_df(spark, {0: 103, 1: 13}), "label", ["id"]
    )
    fold_counts = tally(folds_df, "label", "fold")
    sizes = np.array(
        [[fold_counts[label, fold] for fold in range(1, 6)] for label in (0, 1)]
    )
    assert sizes.sum() == 116
    assert np.ptp(sizes, axis=1).max() == 1 and np.ptp(sizes.sum(axis=0)) == 1


@pytest.mark.parametrize(
    "sizes, kept",
    [
        ({0: 50, 1: 7}, 7),
        ({0: 4, 1: 9, None: 2}, 4),
        ({0: 5}, 0),
    ],
)
def test_undersampling_keeps_all_minority_rows(spark, sizes, kept):
    sample_df = sampling.balanced_undersample(
        make_strata_df(spark, sizes), "label", ["id"]
    )
    assert tally(sample_df.filter("kept"), "label") == Counter({(0,): kept, (1,): kept})


def test_split_depends_on_seed_but_not_partitioning(spark, setting):
    df = make_strata_df(spark, {0: 1800, 1: 200})
    baseline = rows_of(sampling.stratified_split(df, ["label"], ["id"]))
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        rows_of(sampling.stratified_split(df.repartition(7), ["label"], ["id"]))
        == baseline
    )
    assert rows_of(sampling.stratified_split(df, ["label"], ["id"], seed=1)) != baseline
    is_test = np.array([split == "test" for _, _, split in baseline])
    assert np.abs(is_test.reshape(4, -1).mean(axis=1) - 0.3).max() < 0.07
    assert abs(np.corrcoef(is_test[1:], is_test[:-1])[0, 1]) < 0.08


def test_rejects_invalid_sampling_arguments(spark):
    df = make_strata_df(spark, {0: 2})
    with pytest.raises(ValueError, match="test share"):
        sampling.stratified_split(df, ["label"], ["id"], test_share=1.5)
    with pytest.raises(ValueError, match="two folds"):
        sampling.stratified_folds(df, "label", ["id"], folds=1)


def test_sampling_queries_cover_all_labelled_births(spark, odd):
    balance = queries.class_balance(spark, odd).first()
    fold_counts = tally(queries.stratified_folds(spark, odd), "fold")
    assert (
        fold_counts.total() == balance.n_pos + balance.n_neg
        and np.ptp(list(fold_counts.values())) <= 1
    )
    counts = tally(queries.balanced_undersample(spark, odd), "bajo_peso", "kept")
    num_dropped = balance.n_neg - balance.n_pos
    assert counts == {
        (1, True): balance.n_pos,
        (0, True): balance.n_pos,
        (0, False): num_dropped,
    }
