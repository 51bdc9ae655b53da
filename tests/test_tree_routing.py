import numpy as np
import pytest

from natalink.models.trees import Trees


@pytest.mark.parametrize("depth, share_split", [(0, 1), (4, 1), (6, 0.5), (9, 0.1)])
def test_tree_with_few_splits_assigns_nodes_without_per_row_lookups(
    monkeypatch, depth, share_split
):
    rng = np.random.default_rng(depth)
    trees = Trees.unsplit(2, depth)
    bins = rng.integers(9, size=(5, 2000)).astype(np.uint8)
    is_split = rng.random(trees.cut.shape) < share_split
    trees.feature[is_split] = rng.integers(5, size=is_split.sum())
    trees.cut[is_split] = rng.integers(8, size=is_split.sum())
    levels = range(depth + 1)
    expected = [
        trees.route(bins, 1, np.arange(2000), level).tolist() for level in levels
    ]
    monkeypatch.delattr(Trees, "route")
    assert trees.leaves(bins, 1).tolist() == expected[-1]
    assert [trees.places(bins, 1, level).tolist() for level in levels] == expected
