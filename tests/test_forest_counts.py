"""Tests that a forest counts sampled rows in chunks to limit memory use."""

import tracemalloc

import numpy as np

from natalink.models.blocks import Block, ClassSizes
from natalink.models.forest import (
    BalancedForest,
    _Cohort,
    _TreeGrower,
    sample_balanced_rows,
)


def test_large_samples_are_counted_exactly_with_bounded_memory_overhead():
    rng = np.random.default_rng(0)
    bin_counts = np.array([255, 2, 7, 64])
    key = (0, 0)
    labels = rng.random(100_000) < 0.3
    bins = rng.integers(
        bin_counts[:, None], size=(len(bin_counts), len(labels))
    ).astype(np.uint8)
    block = Block(0, 0, bins, labels, np.arange(len(labels), dtype=np.uint64), (0, 0))
    class_sizes = ClassSizes(*np.bincount(labels).tolist())
    grower = _TreeGrower(
        BalancedForest(), {0: _Cohort(class_sizes, bin_counts)}, seed=7
    )
    tree_batch = grower.plant(key, 10)
    tree_batch = grower.deepen(key, tree_batch, grower.count(key, tree_batch, block))

    tracemalloc.start()
    actual, (_, peak_bytes) = (
        grower.count(key, tree_batch, block),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()

    samples = sample_balanced_rows(block, class_sizes, 10, [7, 0, *key])
    expected = []
    for features in tree_batch.candidates:
        for feature, (tree, node) in zip(
            features, np.argwhere(tree_batch.is_open), strict=True
        ):
            rows = samples[tree][
                tree_batch.trees.leaves(bins, tree)[samples[tree]] == node
            ]
            hist_indices = 2 * bins[feature, rows].astype(int) + labels[rows]
            expected += np.bincount(
                hist_indices, minlength=2 * bin_counts[feature]
            ).tolist()
    assert actual.tolist() == expected
    assert peak_bytes < 4 * sum(sample.nbytes for sample in samples)
