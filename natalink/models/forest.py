"""A balanced random forest (Chen, Liaw and Breiman 2004), grown level by level on Spark.

MLlib's forest cannot draw a balanced sample for each tree. Here, each job grows one level of every
tree in every cohort. Each block counts its rows per splittable node, feature and bin. The counts
are aggregated by tree group with a map-side combine, and the reducers choose the splits (Panda et
al. 2009).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from natalink.models.blocks import Block, ClassSizes, TrainingSet, bin_counts
from natalink.models.fitted import TreeModel
from natalink.models.trees import SplitRule, Trees
from natalink.runtime.matrices import take_unchecked, chunk_slices

TREES_PER_GROUP = 20


class _Cohort(NamedTuple):
    sizes: ClassSizes
    bins: np.ndarray


class _TreeGroup(NamedTuple):
    """A group of trees, with positive and total row counts for each node on the deepest level."""

    trees: Trees
    sums: np.ndarray
    is_open: np.ndarray
    candidates: np.ndarray


@dataclass(frozen=True)
class BalancedForest:
    """Random forest that independently undersamples the majority class for each tree.

    Each tree trains on all minority-class rows and an equal number of majority-class rows.
    """

    trees: int = 600
    max_depth: int = 8
    min_leaf_rows: int = 5

    def fit(self, data: TrainingSet, seed: int) -> dict[int, TreeModel]:
        edges, blocks = data.binned()
        sc = data.spark.sparkContext
        cohorts = {c: _Cohort(data.sizes[c], bin_counts(edges[c])) for c in edges}
        grower = _TreeGrower(self, cohorts, seed)
        groups = {
            (cohort, start): grower.plant(
                (cohort, start), min(TREES_PER_GROUP, self.trees - start)
            )
            for cohort in data.cohorts
            for start in range(0, self.trees, TREES_PER_GROUP)
        }
        n_reducers = min(len(groups), sc.defaultParallelism)
        for _ in range(self.max_depth):
            broadcast_state = sc.broadcast((grower, groups))
            counts = blocks.flatMap(partial(_count_block, broadcast_state))
            total_counts = counts.reduceByKey(_add_counts, n_reducers)
            updated = total_counts.map(
                partial(_split_tree_group, broadcast_state)
            ).collectAsMap()
            broadcast_state.destroy()
            groups = {
                key: updated.get(key) or grower.deepen(key, groups[key])
                for key in groups
            }
        return {
            c: _build_model(
                [groups[key] for key in groups if key[0] == c], edges[c], data.sizes[c]
            )
            for c in data.cohorts
        }


def _build_model(
    groups: list[_TreeGroup], edges: np.ndarray, sizes: ClassSizes
) -> TreeModel:
    """Build a model that averages the positive fraction of a row's leaf across all trees."""
    trees = Trees(*map(np.concatenate, zip(*(group.trees for group in groups))))
    positives, totals = np.concatenate([group.sums for group in groups], axis=1)
    leaf_values = positives / np.maximum(totals, 1) / trees.size
    # With a single class every sample is empty, and the model predicts that class.
    offset = float(sizes.positives > 0 and sizes.negatives == 0)
    return TreeModel(
        edges, trees._replace(value=leaf_values), offset, is_log_odds=False
    )


def _count_block(shared: Broadcast, block: Block) -> Iterator[tuple[tuple, np.ndarray]]:
    grower, groups = shared.value
    for key, group in groups.items():
        if key[0] == block.cohort and group.is_open.any():
            yield key, grower.count(key, group, block)


def _add_counts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _downcast_counts(np.add(one, other, dtype=np.uint64))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _split_tree_group(
    shared: Broadcast, counted: tuple[tuple, np.ndarray]
) -> tuple[tuple, _TreeGroup]:
    (grower, groups), (key, counts) = shared.value, counted
    return key, grower.deepen(key, groups[key], counts)


def sample_balanced_rows(
    block: Block, sizes: ClassSizes, n_samples: int, seed: list[int]
) -> list[np.ndarray]:
    """Return this block's row indices for each of ``n_samples`` balanced samples of its cohort.

    Majority-class draws are allocated to blocks proportionally and rounded with a shared random
    offset. The total is exact, every row is equally likely, and blocks need no coordination.
    """
    majority = int(sizes.positives > sizes.negatives)
    pool = np.flatnonzero(block.labels == majority)
    minority_rows = np.flatnonzero(block.labels != majority)
    n_minority = sizes[1 - majority]
    n_majority = sizes[majority]
    start = block.earlier[majority]
    rng = np.random.default_rng([*seed, 1 + block.number])
    samples = []
    for offset in (
        np.random.default_rng(seed).integers(n_majority, size=n_samples).tolist()
    ):
        lower, upper = (
            (n * n_minority + offset) // n_majority for n in (start, start + len(pool))
        )
        majority_rows = rng.choice(pool, upper - lower, replace=False, shuffle=False)
        samples.append(np.concatenate([minority_rows, majority_rows]))
    return samples


def _iter_samples_in_row_order(
    samples: list[np.ndarray], n_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, sample indices) chunks in row order, so one scan covers all samples."""
    bits = len(samples).bit_length()
    packed = np.concatenate(
        [
            sample.astype(np.min_scalar_type(n_rows << bits)) << bits | sample_idx
            for sample_idx, sample in enumerate(samples)
        ]
    )
    packed.sort()
    for chunk_slice in chunk_slices(len(packed)):
        chunk = packed[chunk_slice].astype(np.intp)
        yield chunk >> bits, chunk & ((1 << bits) - 1)


@dataclass(frozen=True)
class _TreeGrower:
    """Grows tree groups one level at a time. Groups are keyed by (cohort, first tree index)."""

    forest: BalancedForest
    cohorts: dict[int, _Cohort]
    seed: int

    def plant(self, key: tuple, n_trees: int) -> _TreeGroup:
        n_minority = min(self.cohorts[key[0]].sizes)
        sums = np.stack(
            [np.full((n_trees, 1), n_minority), np.full((n_trees, 1), 2 * n_minority)]
        )
        return self._open(
            key, Trees.unsplit(n_trees, 0), sums, np.ones((n_trees, 1), bool)
        )

    def count(self, key: tuple, group: _TreeGroup, block: Block) -> np.ndarray:
        """Return interleaved negative and positive counts per candidate feature and bin."""
        cohort = self.cohorts[block.cohort]
        trees = group.trees
        samples = sample_balanced_rows(
            block, cohort.sizes, trees.size, [self.seed, 0, *key]
        )
        n_bins = cohort.bins[group.candidates]
        n_nodes = group.is_open.size
        # Offsets per candidate slot, class and node. Rows in terminal nodes go to trailing padding.
        bin_offsets = np.full((len(n_bins), 2, n_nodes), n_bins.sum())
        column_starts = np.zeros((len(n_bins), n_nodes), np.intp)
        is_open = group.is_open.ravel()
        bin_offsets[:, :, is_open] = (np.cumsum(n_bins).reshape(n_bins.shape) - n_bins)[
            :, None
        ]
        column_starts[:, is_open] = group.candidates.astype(np.intp) * len(block.labels)
        counts = np.zeros((2, n_bins.sum() + cohort.bins.max()), np.uint32)
        bin_offsets[:, 1] += counts.shape[1]
        for rows, tree in _iter_samples_in_row_order(samples, len(block.labels)):
            node = tree * group.is_open.shape[1] + trees.route(
                block.bins, tree, rows, trees.depth
            )
            class_node = node + take_unchecked(block.labels, rows) * n_nodes
            for starts, offsets in zip(column_starts, bin_offsets):
                value_idx = take_unchecked(starts, node)
                count_idx = take_unchecked(offsets, class_node)
                value_idx += rows
                count_idx += take_unchecked(block.bins, value_idx)
                np.add.at(counts.ravel(), count_idx, np.uint32(1))
        return _downcast_counts(counts[:, : n_bins.sum()].T.ravel())

    def deepen(
        self, key: tuple, group: _TreeGroup, counts: np.ndarray | None = None
    ) -> _TreeGroup:
        """Add a level, splitting every splittable node whose best split has positive gain."""
        level = Trees.unsplit(group.trees.size, group.trees.depth)
        left = group.sums.copy()
        if counts is not None:
            negatives, positives = counts.reshape(-1, 2).T.astype(float)
            histogram = np.stack([positives, positives + negatives])
            rule = SplitRule(min_rows=self.forest.min_leaf_rows)
            splits = rule.best_splits(
                histogram, group.candidates, self.cohorts[key[0]].bins
            )
            has_gain = splits.gain > 0
            tree, node = (index[has_gain] for index in np.nonzero(group.is_open))
            level.feature[tree, node] = splits.feature[has_gain]
            level.cut[tree, node] = splits.cut[has_gain]
            level.gain[tree, node], left[:, tree, node] = (
                splits.gain[has_gain],
                splits.left[:, has_gain],
            )
        trees = Trees(*map(np.hstack, zip(group.trees, level)))
        sums = np.stack([left, group.sums - left], axis=-1).reshape(2, trees.size, -1)
        return self._open(key, trees, sums, np.repeat(level.gain > 0, 2, axis=1))

    def _open(
        self, key: tuple, trees: Trees, sums: np.ndarray, is_new: np.ndarray
    ) -> _TreeGroup:
        """Sample up to sqrt(n_features) candidate features for each new splittable node."""
        (positives, totals), bins = sums, self.cohorts[key[0]].bins
        nonconstant_features = np.flatnonzero(bins > 1).astype(np.int32)
        can_grow = trees.depth < self.forest.max_depth and len(nonconstant_features) > 0
        is_impure = (positives > 0) & (positives < totals)
        is_open = (
            is_new & is_impure & (totals >= 2 * self.forest.min_leaf_rows) & can_grow
        )
        rng = np.random.default_rng([self.seed, 1, *key, trees.depth])
        shuffled = rng.permuted(
            np.tile(nonconstant_features, (is_open.sum(), 1)), axis=1
        )
        return _TreeGroup(
            trees, sums, is_open, shuffled[:, : math.isqrt(len(bins))].T.copy()
        )
