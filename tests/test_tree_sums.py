"""Summing tree predictions allocates no full-length numeric array other than the output."""

import tracemalloc

import numpy as np

from natalink.models.trees import Trees


def test_tree_predictions_are_summed_in_place():
    rng = np.random.default_rng(0)
    trees = Trees.unsplit(5, 4)
    rows = np.arange(300_003)
    bins = rng.integers(9, size=(5, len(rows))).astype(np.uint8)
    is_split = rng.random(trees.cut.shape) < 0.7
    trees.feature[is_split] = rng.integers(5, size=is_split.sum())
    trees.cut[is_split] = rng.integers(8, size=is_split.sum())
    trees.value[:], base_scores = rng.normal(size=trees.value.shape), rng.normal(
        size=len(rows)
    )

    tracemalloc.start()
    actual, (_, peak_bytes) = (
        trees.add_to(base_scores, bins),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()

    leaf_values = (
        trees.value[tree, trees.route(bins, tree, rows, 4)]
        for tree in range(trees.size)
    )
    assert np.array_equal(actual, sum(leaf_values, base_scores))
    assert peak_bytes < 2 * actual.nbytes
