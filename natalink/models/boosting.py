"""Gradient-boosted trees for logistic loss, using histograms aggregated over all rows in Spark.

MLlib's booster lacks leaf regularization, a leaf limit and early-stopping patience. Here, each pass
over the data adds one level to the growing trees of all cohorts. Trees finish sequentially: each
tree's last level and leaf values (exact Newton steps) use the gradients after all earlier trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from natalink.models.blocks import Block, ClassSizes, TrainingSet, bin_counts
from natalink.models.fitted import TreeModel, sigmoid
from natalink.models.histograms import LeafAssignment, histogram, tree_histograms
from natalink.models.trees import NO_CUT, SplitRule, Trees
from natalink.runtime.matrices import take_unchecked, chunk_slices
from natalink.runtime.scratch import get_shared_folder
from natalink.runtime.session import prepare_worker_for_short_tasks

__all__ = ["BoostedTrees", "Boosting", "histogram", "sampled_rows"]

# Intervals for refreshing the cached log-odds and for checkpointing them. Checkpoints bound the
# recomputation needed after an executor is lost.
TREES_PER_RENEWAL = 10
RENEWALS_PER_CHECKPOINT = 6

SUMS_PER_REDUCER = 48
# Limit on partial aggregates collected to the driver per pass, across all cohorts.
MAX_COLLECTED_SUMS = 30


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree learner with class weighting.

    Positive rows have weight ``(negatives / positives) ** balance``; negative rows have weight 1.
    Each tree keeps the splits chosen by best-first growth to ``max_leaves`` within ``max_depth``.
    With ``pipelined``, a new tree starts on every pass without waiting for the previous one. This
    cuts the number of passes by a factor of ``max_depth``, but a split ``n`` levels above the last
    is chosen without the latest ``n`` trees.
    """

    rounds: int
    learning_rate: float
    max_depth: int
    max_leaves: int
    rule: SplitRule
    balance: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    pipelined: bool = True

    def fit(self, data: TrainingSet, seed: int) -> dict[int, TreeModel]:
        with Boosting(self, data, seed) as boosting:
            return boosting.advance(self.rounds, data.cohorts)


class _Loss(NamedTuple):
    """Class-weighted logistic loss for one cohort.

    Block sums are rounded to multiples of ``quantum``, keeping 46 bits of precision relative to the
    cohort's total weight. They then add exactly, so task completion order cannot affect the model.
    """

    positive_weight: float
    prior: float
    quantum: float

    @classmethod
    def of(cls, sizes: ClassSizes, balance: float) -> _Loss:
        weight = (max(sizes.negatives, 1) / max(sizes.positives, 1)) ** balance
        pos_total = max(weight * sizes.positives, 0.5)
        neg_total = max(sizes.negatives, 0.5)
        quantum = 2.0 ** (math.ceil(math.log2(pos_total + neg_total)) - 46)
        return cls(weight, math.log(pos_total / neg_total), quantum)

    def derivatives(self, log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each row's gradient and Hessian as a complex number, so one sum adds both."""
        grad_hess = np.empty(len(labels), complex)
        class_weights = np.array([1.0, self.positive_weight])
        for rows in chunk_slices(len(labels)):
            probability = sigmoid(log_odds[rows])
            weights = take_unchecked(class_weights, labels[rows].view(np.uint8))
            np.multiply(weights, probability - labels[rows], grad_hess.real[rows])
            np.multiply(weights * probability, 1 - probability, grad_hess.imag[rows])
        return grad_hess


class Boosting:
    """Incremental training state, allowing some cohorts to continue after others have stopped."""

    def __init__(self, settings: BoostedTrees, data: TrainingSet, seed: int):
        get_shared_folder(data.spark)
        self._settings, self._seed = settings, seed
        self._edges, blocks = data.binned()
        self._losses = {
            c: _Loss.of(data.sizes[c], settings.balance) for c in data.cohorts
        }
        self._trees = {
            c: Trees.unsplit(settings.rounds, settings.max_depth) for c in data.cohorts
        }
        all_features = np.tile(np.arange(data.n_features), (settings.rounds, 1))
        n_sampled = max(1, round(settings.feature_share * data.n_features))
        self._features = np.random.default_rng(seed).permuted(all_features, axis=1)[
            :, :n_sampled
        ]
        self._passes = self._applied = self._renewals = 0
        self._scored: RDD = blocks.map(partial(_with_prior, self._losses))
        self._cached: list[RDD] = []

    def __enter__(self) -> Boosting:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def advance(self, rounds: int, cohorts: Iterable[int]) -> dict[int, TreeModel]:
        """Train up to ``rounds`` trees and return the models. Omitted cohorts cannot be resumed."""
        self._trees = {cohort: self._trees[cohort] for cohort in cohorts}
        has_rows = self._scored.getNumPartitions() > 0
        while has_rows and self._finished < rounds:
            if self._finished - self._applied >= TREES_PER_RENEWAL:
                self._renew_log_odds()
            self._run_pass()
            self._release(keep=1)
        return {
            c: TreeModel(
                self._edges[c], trees.between(0, rounds), self._losses[c].prior, True
            )
            for c, trees in self._trees.items()
        }

    @property
    def _passes_per_tree(self) -> int:
        return 1 if self._settings.pipelined else self._settings.max_depth

    @property
    def _finished(self) -> int:
        return max(
            (self._passes - self._settings.max_depth) // self._passes_per_tree + 1, 0
        )

    def _run_pass(self) -> None:
        n_started = min(
            self._passes // self._passes_per_tree + 1, self._settings.rounds
        )
        levels = {
            tree - self._applied: self._passes - tree * self._passes_per_tree
            for tree in range(self._finished, n_started)
        }
        steps = {
            cohort: _BoostingStep(
                self._settings,
                self._seed,
                self._losses[cohort],
                bin_counts(self._edges[cohort]),
                self._applied,
                trees.between(self._applied, n_started),
                self._features[self._applied : n_started],
                levels,
            )
            for cohort, trees in self._trees.items()
        }
        partial_sums = self._scored.mapPartitionsWithIndex(
            partial(_compute_partition_sums, steps)
        )
        tasks_per_cohort = self._scored.getNumPartitions() // len(self._losses)
        for cohort, sums in _sum_by_cohort(
            partial_sums, tasks_per_cohort, len(steps)
        ).items():
            steps[cohort].grow(sums)
        self._passes += 1

    def _renew_log_odds(self) -> None:
        new_trees = {
            c: t.between(self._applied, self._finished) for c, t in self._trees.items()
        }
        self._scored = self._scored.mapPartitions(partial(_apply_trees, new_trees))
        self._cached.append(self._scored.persist(StorageLevel.MEMORY_AND_DISK))
        self._applied, self._renewals = self._finished, self._renewals + 1
        if self._renewals % RENEWALS_PER_CHECKPOINT == 0:
            self._scored.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _with_prior(losses: dict[int, _Loss], block: Block) -> tuple[Block, float]:
    return block, losses[block.cohort].prior


def _apply_trees(trees: dict[int, Trees], scored: Iterable[tuple]) -> Iterator[tuple]:
    for block, log_odds in scored:
        if block.cohort in trees:
            yield block, trees[block.cohort].add_to(log_odds, block.bins)


def _compute_partition_sums(
    steps: dict[int, _BoostingStep], task: int, scored: Iterable[tuple]
) -> Iterable[tuple]:
    prepare_worker_for_short_tasks()
    totals = {}
    for block, log_odds in scored:
        if block.cohort in steps:
            key = (block.cohort, task)
            sums = steps[block.cohort].measure(block, log_odds)
            totals[key] = _add_sums(totals[key], sums) if key in totals else sums
    return totals.items()


def _add_sums(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    return [a + b for a, b in zip(first, second, strict=True)]


def _sum_by_cohort(
    sums: RDD, n_tasks: int, n_cohorts: int
) -> dict[int, list[np.ndarray]]:
    """Tree-reduce each cohort's ``n_tasks`` partial sums so that only a few reach the driver."""
    while n_tasks > max(MAX_COLLECTED_SUMS // n_cohorts, 1):
        n_tasks = math.ceil(n_tasks / SUMS_PER_REDUCER)
        rekeyed = sums.map(
            lambda item, n=n_tasks: ((item[0][0], item[0][1] % n), item[1])
        )
        sums = rekeyed.reduceByKey(_add_sums, n_tasks * n_cohorts)
    return sums.map(lambda item: (item[0][0], item[1])).reduceByKeyLocally(_add_sums)


def sampled_rows(ids: np.ndarray, fraction: float, seed: int, tree: int) -> np.ndarray:
    """Return the row indices sampled for a tree. Given seed and tree, only the row ID matters."""
    return np.flatnonzero(_is_sampled(ids, fraction, seed, tree))


def _is_sampled(ids: np.ndarray, fraction: float, seed: int, tree: int) -> np.ndarray:
    keys = (
        np.random.default_rng([seed, 1, tree]).integers(2**64, size=3, dtype=np.uint64)
        | 1
    )
    is_sampled = np.empty(len(ids), bool)
    for rows in chunk_slices(len(ids)):
        hashes = ids[rows] ^ keys[0]
        hashes *= keys[1]
        hashes ^= hashes >> 32
        hashes *= keys[2]
        np.less(hashes, round(fraction * 2**32) << 32, is_sampled[rows])
    return is_sampled


@dataclass(frozen=True)
class _BoostingStep:
    """One boosting pass for one cohort.

    ``trees`` is a view starting at tree index ``first``, and ``levels`` maps each growing tree in
    that view to its current depth.
    """

    settings: BoostedTrees
    seed: int
    loss: _Loss
    bins: np.ndarray
    first: int
    trees: Trees
    features: np.ndarray
    levels: dict[int, int]

    def measure(self, block: Block, log_odds: np.ndarray) -> list[np.ndarray]:
        """Compute the block's gradient and Hessian histograms for each growing tree.

        Runs on executors. Row counts are included if the split rule needs them.
        """
        log_odds = self.trees.between(0, min(self.levels)).add_to(log_odds, block.bins)
        derivatives = self.loss.derivatives(log_odds, block.labels)
        quantum = self.loss.quantum
        assignments = [
            self._divide(block, tree, level) for tree, level in self.levels.items()
        ]
        count_rows = self.settings.rule.min_rows > 0
        histograms = tree_histograms(
            block.bins, self.bins, assignments, derivatives, count_rows
        )
        for sums in histograms:
            sums[:2] = np.rint(sums[:2] / quantum) * quantum
        return histograms

    def _divide(self, block: Block, tree: int, level: int) -> LeafAssignment:
        leaves = self._leaves_so_far(tree, level)
        fraction = self.settings.row_share
        sentinel_leaf = np.min_scalar_type(len(leaves)).type(len(leaves))
        leaf = self.trees.places(block.bins, tree, level)
        if len(leaves) < 1 << level:
            leaf_lookup = np.searchsorted(leaves, np.arange(1 << level, 2 << level))
            leaf = take_unchecked(leaf_lookup.astype(sentinel_leaf.dtype), leaf)
        if fraction < 1:
            is_sampled = _is_sampled(block.ids, fraction, self.seed, self.first + tree)
            leaf = np.maximum(leaf, ~is_sampled * sentinel_leaf)
        return LeafAssignment(self.features[tree], leaf, len(leaves))

    def grow(self, histograms: list[np.ndarray]) -> None:
        """Add a level to each growing tree using histograms aggregated over all blocks."""
        for (tree, level), sums in zip(self.levels.items(), histograms, strict=True):
            leaves = self._leaves_so_far(tree, level)
            features = self.features[tree]
            candidates = np.repeat(features[:, None], len(leaves), axis=1)
            splits = self.settings.rule.best_splits(sums, candidates, self.bins)
            self.trees.feature[tree, leaves] = splits.feature
            self.trees.cut[tree, leaves] = splits.cut
            self.trees.gain[tree, leaves] = splits.gain
            self._keep_best_splits(tree)
            if level == self.settings.max_depth - 1:
                first_feature_sums = sums[:2, : len(leaves) * self.bins[features[0]]]
                parent_sums = first_feature_sums.reshape(2, len(leaves), -1).sum(axis=2)
                child_sums = np.hstack([splits.left[:2], parent_sums - splits.left[:2]])
                self._set_leaf_values(
                    tree, np.hstack([2 * leaves, 2 * leaves + 1]), child_sums
                )

    def _leaves_so_far(self, tree: int, level: int) -> np.ndarray:
        nodes, is_split = [1], (self.trees.cut[tree] != NO_CUT).tolist()
        for _ in range(level):
            nodes = [
                2 * node + side for node in nodes for side in range(1 + is_split[node])
            ]
        return np.array(nodes)

    def _keep_best_splits(self, tree: int) -> None:
        """Select splits best-first by gain until ``max_leaves`` is reached, and prune the rest."""
        gains = self.trees.gain[tree].tolist()
        frontier = []
        is_pruned = np.ones(len(gains), bool)

        def push_candidate(node: int) -> None:
            while node < len(gains) and not gains[node]:
                node *= 2
            if node < len(gains):
                heappush(frontier, (-gains[node], node))

        push_candidate(1)
        for _ in range(self.settings.max_leaves - 1):
            if frontier:
                _, node = heappop(frontier)
                is_pruned[node] = False
                push_candidate(2 * node)
                push_candidate(2 * node + 1)
        self.trees.cut[tree, is_pruned], self.trees.gain[tree, is_pruned] = NO_CUT, 0

    def _set_leaf_values(self, tree: int, nodes: np.ndarray, sums: np.ndarray) -> None:
        """Set leaf values with a Newton step, merging last-level node sums under pruned splits."""
        leaf, cuts, rule = np.ones_like(nodes), self.trees.cut[tree], self.settings.rule
        for level in reversed(range(self.settings.max_depth)):
            leaf = 2 * leaf + (nodes >> level & 1) * (cuts[leaf] != NO_CUT)
        gradient, hessian = (
            np.bincount(leaf - len(cuts), weights, len(cuts)) for weights in sums
        )
        step = rule.shrink(gradient) / np.maximum(hessian + rule.l2, rule.min_hessian)
        self.trees.value[tree] = -self.settings.learning_rate * step
