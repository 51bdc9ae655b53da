"""Aggregate a block's rows into histograms for several trees, minimizing passes over the rows.

Adding a row to a histogram cell costs the same however many dimensions the cell encodes. Features
with few bins are therefore bundled into one code, and trees share one grouping of the rows, keyed
by leaf combination. Each per-tree, per-feature histogram is a marginal of a small joint histogram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from operator import mul
from typing import NamedTuple

import numpy as np

from natalink.runtime.matrices import take_unchecked

# A joint histogram must fit in the CPU cache and be cheaper to marginalize than to build.
MAX_CODES = 64
MAX_COMBINATIONS = 512
ROWS_PER_COMBINATION = 256


class LeafAssignment(NamedTuple):
    """A tree's features and each row's leaf index. Excluded rows have the index ``leaves``."""

    features: np.ndarray
    leaf: np.ndarray
    leaves: int


def histogram(
    bins: np.ndarray,
    widths: np.ndarray,
    leaf: np.ndarray,
    n_leaves: int,
    values: np.ndarray | None,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return sums of ``values`` (row counts if None), ordered by feature, then leaf, then bin.

    If ``counts`` is given, row counts are added to it in place during the same pass.
    """
    sums, start = [], 0
    for feature_bins, width in zip(bins, widths.tolist()):
        size = n_leaves * width
        cells = (
            leaf.astype(np.min_scalar_type(size), copy=False) * width + feature_bins
        ).astype(np.intp)
        if values is None:
            sums.append(np.bincount(cells, minlength=size))
        else:
            sums.append(np.zeros(size, values.dtype))
            np.add.at(sums[-1], cells, values)
        if counts is not None:
            counts[start : start + size] += np.bincount(cells, minlength=size)
        start += size
    return np.concatenate(sums) if sums[1:] else sums[0]


def tree_histograms(
    bins: np.ndarray,
    widths: np.ndarray,
    assignments: Sequence[LeafAssignment],
    values: np.ndarray,
    count_rows: bool,
) -> list[np.ndarray]:
    """Compute a :func:`histogram` for each leaf assignment.

    Each result has a row of real parts, a row of imaginary parts and, optionally, a row of counts.
    """
    histograms, n_stats = [], 2 + count_rows
    for group, combination, leaves in _combine_assignments(assignments):
        leaf_masks = [
            leaf_ids == np.arange(tree.leaves)[:, None]
            for tree, leaf_ids in zip(group, leaves)
        ]
        membership, marginals = np.vstack(leaf_masks).astype(float), {}
        for bundle in _bundle_features(
            np.unique(np.hstack([tree.features for tree in group])), widths
        ):
            sizes = tuple(widths[bundle].tolist())
            code = bins[bundle[0]]
            for feature, size in zip(bundle[1:], sizes[1:]):
                code = code * size + bins[feature]
            histogram_args = (
                code[None],
                np.array([math.prod(sizes)]),
                combination,
                leaves.shape[1],
            )
            counts = (
                np.zeros(leaves.shape[1] * math.prod(sizes)) if count_rows else None
            )
            joint = histogram(*histogram_args, values, counts)
            sums = membership @ joint.view(float).reshape(leaves.shape[1], -1)
            by_code = [sums[:, ::2], sums[:, 1::2]]
            if count_rows:
                by_code.append(membership @ counts.reshape(leaves.shape[1], -1))
            by_bin = (np.vstack(by_code) @ _code_to_bin_matrix(sizes)).reshape(
                n_stats, len(membership), -1
            )
            for feature, size, end in zip(bundle, sizes, accumulate(sizes)):
                marginals[feature] = by_bin[:, :, end - size : end]
        for tree, end in zip(group, accumulate(tree.leaves for tree in group)):
            tree_marginals = (
                marginals[feature][:, end - tree.leaves : end]
                for feature in tree.features.tolist()
            )
            histograms.append(
                np.hstack(
                    [marginal.reshape(n_stats, -1) for marginal in tree_marginals]
                )
            )
    return histograms


def _combine_assignments(
    assignments: Sequence[LeafAssignment],
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Group consecutive leaf assignments that can share a joint histogram.

    Yield the group, each row's combination index, and each assignment's leaf per combination.
    """
    pending = list(assignments)
    while pending:
        group = [pending.pop(0)]
        combination, leaves = group[0].leaf, np.arange(group[0].leaves + 1)[None]
        limit = min(MAX_COMBINATIONS, len(combination) // ROWS_PER_COMBINATION)
        while pending:
            # Merge in one step all assignments that fit the limit even if every combination occurs.
            sizes = accumulate((tree.leaves + 1 for tree in pending), mul)
            batch = pending[
                : max(sum(leaves.shape[1] * size <= limit for size in sizes), 1)
            ]
            shape = leaves.shape[1], *(tree.leaves + 1 for tree in batch)
            joint = combination.astype(np.min_scalar_type(math.prod(shape)))
            for tree in batch:
                joint *= tree.leaves + 1
                joint += tree.leaf.astype(joint.dtype)
            is_observed = np.bincount(joint := joint.astype(np.intp)) > 0
            if is_observed.sum() > limit:
                break
            previous_ids, *batch_leaves = np.unravel_index(
                np.flatnonzero(is_observed), shape
            )
            combination = take_unchecked(
                (np.cumsum(is_observed) - 1).astype(np.uint16), joint
            )
            group, leaves = group + batch, np.vstack(
                [leaves[:, previous_ids], *batch_leaves]
            )
            del pending[: len(batch)]
        yield group, combination, leaves


def _bundle_features(features: np.ndarray, widths: np.ndarray) -> list[list[int]]:
    """Pack features into bundles by first-fit decreasing on bin count, up to ``MAX_CODES``."""
    bundles, code_counts = [], []
    for width, feature in sorted(
        zip(widths[features].tolist(), features.tolist()), reverse=True
    ):
        index = next(
            (i for i, used in enumerate(code_counts) if used * width <= MAX_CODES),
            len(code_counts),
        )
        if index == len(code_counts):
            bundles.append([])
            code_counts.append(1)
        bundles[index].append(feature)
        code_counts[index] *= width
    return bundles


@lru_cache(maxsize=1024)
def _code_to_bin_matrix(sizes: tuple[int, ...]) -> np.ndarray:
    """Build a matrix that maps each bundle code to the one-hot encoded bin of each feature."""
    codes, blocks = np.arange(math.prod(sizes)), []
    for size in reversed(sizes):
        codes, feature_bins = np.divmod(codes, size)
        blocks.insert(0, np.eye(size)[feature_bins])
    return np.hstack(blocks)
