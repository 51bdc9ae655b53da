"""Tests that all trees in a batch share a single scan of a block's bins."""

import numpy as np
import pytest

from natalink.models.blocks import Block, ClassSizes
from natalink.models.forest import (
    BalancedForest,
    _Cohort,
    _TreeGrower,
    sample_balanced_rows,
)
from natalink.models.trees import Trees


@pytest.mark.parametrize("size, trees", [(60, 3), (2048, 16), (30_000, 20)])
def test_tree_batch_builds_open_node_histograms_in_one_scan(monkeypatch, size, trees):
    rng = np.random.default_rng(0)
    bin_counts = np.array([255, 2, 7, 64])
    key = (0, 0)
    labels = rng.random(size) < 0.3
    bins = rng.integers(bin_counts[:, None], size=(len(bin_counts), size)).astype(
        np.uint8
    )
    block = Block(0, 0, bins, labels, np.arange(size, dtype=np.uint64), (0, 0))
    class_sizes = ClassSizes(*np.bincount(labels).tolist())
    grower = _TreeGrower(
        BalancedForest(), {0: _Cohort(class_sizes, bin_counts)}, seed=7
    )
    tree_batch = grower.plant(key, trees)
    for _ in range(2):
        tree_batch = grower.deepen(
            key, tree_batch, grower.count(key, tree_batch, block)
        )
    assert tree_batch.is_open.any() and not tree_batch.is_open.all()

    samples = sample_balanced_rows(block, class_sizes, trees, [7, 0, *key])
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
    original_route, visited_rows = Trees.route, []

    def route_spy(self, bins, tree, rows, level):
        visited_rows.extend(rows.tolist())
        return original_route(self, bins, tree, rows, level)

    monkeypatch.setattr(Trees, "route", route_spy)
    assert grower.count(key, tree_batch, block).tolist() == expected
    assert np.array_equal(visited_rows, np.sort(np.concatenate(samples)))
