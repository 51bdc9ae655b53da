"""Binary trees over binned features, and histogram-based split finding."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from natalink.runtime.matrices import take_unchecked, chunk_slices

NO_CUT = 255
# Comparing this many full byte columns costs about as much as one bin lookup per row.
COMPARISONS_PER_LOOKUP = 12


class Trees(NamedTuple):
    """Equal-depth trees, one per array row. Node 1 is the root; node n has children 2n and 2n + 1.

    A data row goes right if its bin exceeds the node's ``cut`` threshold. Unsplit nodes send all
    rows left, so every row reaches the last level, where ``value`` has one entry per node.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> Trees:
        shape = (n_trees, 1 << depth)
        cuts = np.full(shape, NO_CUT, np.uint8)
        return cls(
            np.zeros(shape, np.int32),
            cuts,
            np.zeros(shape, np.float32),
            np.zeros(shape),
        )

    @property
    def size(self) -> int:
        return self.cut.shape[0]

    @property
    def depth(self) -> int:
        return self.cut.shape[1].bit_length() - 1

    def between(self, start: int, end: int) -> Trees:
        return Trees(*(array[start:end] for array in self))

    def route(
        self, bins: np.ndarray, tree: int | np.ndarray, rows: np.ndarray, level: int
    ):
        """Return each row's zero-based node position at ``level``.

        ``tree`` is either a single tree index or one index per row.
        """
        column_starts = self.feature.ravel().astype(np.intp) * bins.shape[1]
        cuts = self.cut.ravel()
        tree_offset = tree * self.cut.shape[1]
        node = np.ones(len(rows), np.intp)
        for _ in range(level):
            node_offsets = tree_offset + node
            bin_offsets = take_unchecked(column_starts, node_offsets)
            bin_offsets += rows
            node += node
            node += take_unchecked(bins, bin_offsets) > take_unchecked(
                cuts, node_offsets
            )
        return node - (1 << level)

    def places(self, bins: np.ndarray, tree: int, level: int) -> np.ndarray:
        """Compute :meth:`route` for all rows, comparing whole columns if there are few splits."""
        splits = np.flatnonzero(self.cut[tree, 1 : 1 << level] != NO_CUT) + 1
        if len(splits) > COMPARISONS_PER_LOOKUP * level:
            return self.between(tree, tree + 1).route(
                bins, 0, np.arange(bins.shape[1]), level
            )
        # Each node's rows are stored as a bitset, keyed by its leftmost descendant's position.
        path_bits = np.zeros((level, (bins.shape[1] + 7) // 8), np.uint8)
        row_masks = {0: np.full(path_bits.shape[1], 255, np.uint8)}
        for node in splits.tolist():
            levels_below = level - node.bit_length()
            if (leftmost := (2 * node << levels_below) - (1 << level)) in row_masks:
                goes_right = np.packbits(
                    bins[self.feature[tree, node]] > self.cut[tree, node]
                )
                goes_right &= row_masks[leftmost]
                row_masks[leftmost] ^= goes_right
                row_masks[leftmost + (1 << levels_below)] = goes_right
                path_bits[levels_below] |= goes_right
        positions = np.zeros(bins.shape[1], np.min_scalar_type((1 << level) - 1))
        for level_bits in path_bits[::-1]:
            positions += positions
            positions += np.unpackbits(level_bits, count=len(positions))
        return positions

    def leaves(self, bins: np.ndarray, tree: int) -> np.ndarray:
        return self.places(bins, tree, self.depth).astype(np.intp, copy=False)

    def add_to(self, total: np.ndarray | float, bins: np.ndarray) -> np.ndarray:
        """Add the trees' predictions sequentially, so a row's sum never depends on other rows."""
        total = np.full(bins.shape[1], total, float)
        for tree, values in enumerate(self.value):
            leaves = self.places(bins, tree, self.depth)
            for rows in chunk_slices(len(total)):
                total[rows] += values.take(leaves[rows], mode="clip")
        return total

    def node_means(self, leaf_counts: np.ndarray) -> np.ndarray:
        """Return the mean prediction of the rows reaching each node or leaf of each tree."""
        counts = leaf_counts.reshape(self.value.shape)
        sums, levels = counts * self.value, []
        for _ in range(self.depth + 1):
            levels.insert(0, sums / np.maximum(counts, 1))
            sums, counts = (
                array[:, :-1:2] + array[:, 1::2] for array in (sums, counts)
            )
        return np.hstack([np.zeros((self.size, 1)), *levels])


class Splits(NamedTuple):
    """The best split of each node, with its left child's sums. A gain of 0 means no split."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray


@dataclass(frozen=True)
class SplitRule:
    """Second-order gain with leaf penalties (Chen and Guestrin 2016).

    A histogram has three rows: gradient sums, Hessian sums and row counts. Counts may be omitted
    if they equal the Hessian sums. With labels as gradients and unit Hessians, the gain is the
    decrease in Gini impurity.
    """

    l1: float = 0.0
    l2: float = 0.0
    min_rows: int = 0
    min_hessian: float = 1e-3

    def shrink(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - np.clip(gradient, -self.l1, self.l1) if self.l1 else gradient

    def best_splits(
        self, histogram: np.ndarray, candidates: np.ndarray, n_bins: np.ndarray
    ) -> Splits:
        """Find the highest-gain split for each node.

        ``candidates[slot, node]`` holds feature indices; the histogram has their bins in that order.
        """
        widths = n_bins[candidates].ravel()
        ends = np.cumsum(widths)
        starts = ends - widths
        cumulative = np.cumsum(histogram, axis=1, dtype=float)
        preceding = cumulative[:, starts] - histogram[:, starts]
        totals = cumulative[:, ends - 1] - preceding
        left = cumulative - np.repeat(preceding, widths, axis=1)
        scores = self._merit(left) + self._merit(
            np.repeat(totals, widths, axis=1) - left
        )

        nodes = np.arange(candidates.shape[1])
        slot = (
            np.maximum.reduceat(scores, starts).reshape(candidates.shape).argmax(axis=0)
        )
        chosen = slot * len(nodes) + nodes
        cells = np.minimum(
            starts[chosen, None] + np.arange(widths.max()), ends[chosen, None] - 1
        )
        cut = scores[cells].argmax(axis=1)
        best = starts[chosen] + cut
        parent_score = np.maximum(self._merit(totals[:, chosen]), 0)
        gain = np.where(
            scores[best] > parent_score + 1e-9, scores[best] - parent_score, 0
        )
        return Splits(gain, candidates[slot, nodes], cut, left[:, best])

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        is_valid = (sums[1] >= self.min_hessian) & (sums[-1] >= self.min_rows)
        scores = np.full(sums.shape[1], -np.inf)
        return np.divide(
            np.square(self.shrink(sums[0])), sums[1] + self.l2, scores, where=is_valid
        )
