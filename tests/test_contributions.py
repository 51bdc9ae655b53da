import numpy as np
import pytest

from natalink.models.fitted import TreeModel
from natalink.models.trees import NO_CUT, Trees


def test_per_leaf_contributions_match_per_row_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    trees = Trees.unsplit(6, 3)
    trees.feature[:], trees.value[:] = rng.integers(4, size=(6, 8)), rng.normal(
        size=(6, 8)
    )
    trees.cut[:] = rng.choice([0, 1, 2, NO_CUT], (6, 8))
    model = TreeModel(np.tile([0.5, 1.5, 2.5], (4, 1)), trees, 0.25, True)
    features = rng.integers(4, size=(50, 4)).astype(float)
    leaf_counts = model.tally(features[:30])
    expected = np.zeros(features.shape)
    for split_features, thresholds, means in zip(
        trees.feature, trees.cut, trees.node_means(leaf_counts)
    ):
        for row, contributions in zip(features, expected):
            node = 1
            while node < len(thresholds):
                child = 2 * node + (row[split_features[node]] > thresholds[node])
                contributions[split_features[node]] += means[child] - means[node]
                node = child
    original_leaves = Trees.leaves
    traversed_trees = []

    def leaves_spy(self, bins, tree):
        traversed_trees.append(tree)
        return original_leaves(self, bins, tree)

    monkeypatch.setattr(Trees, "leaves", leaves_spy)
    assert model.contributions(features, leaf_counts)[1] == pytest.approx(
        expected, abs=1e-12
    )
    assert traversed_trees == list(range(trees.size))
