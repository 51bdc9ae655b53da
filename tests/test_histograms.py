"""Tests that the trees in a boosting pass share row scans when building histograms."""

import numpy as np
import pytest

from natalink.models import histograms
from natalink.models.histograms import LeafAssignment, histogram, tree_histograms

BIN_COUNTS = np.array([2, 255, 3, 1, 64, 2, 5, 2, 7, 2])


def make_histogram_inputs(num_rows, leaf_counts):
    rng = np.random.default_rng(num_rows)
    bins = rng.integers(BIN_COUNTS[:, None], size=(len(BIN_COUNTS), num_rows)).astype(
        np.uint8
    )
    assignments = [
        LeafAssignment(
            rng.permutation(len(BIN_COUNTS))[:7], rng.integers(n + 1, size=num_rows), n
        )
        for n in leaf_counts
    ]
    return bins, assignments, rng.normal(size=num_rows) + 1j * rng.random(num_rows)


@pytest.mark.parametrize("rows", [1, 3000, 80_000])
def test_shared_histograms_match_per_tree_histograms(rows):
    bins, assignments, weights = make_histogram_inputs(rows, [24, 8, 4, 2, 1])
    actual = tree_histograms(bins, BIN_COUNTS, assignments, weights, count_rows=True)
    for (features, leaf_ids, num_leaves), sums in zip(assignments, actual, strict=True):
        mask = leaf_ids < num_leaves
        args = bins[features][:, mask], BIN_COUNTS[features], leaf_ids[mask], num_leaves
        assert sums[0] + 1j * sums[1] == pytest.approx(
            histogram(*args, weights[mask]), abs=1e-9
        )
        assert sums[2].tolist() == histogram(*args, None).tolist()


def test_rows_are_scanned_once_per_bundle_not_per_tree_and_feature(monkeypatch):
    (bins, assignments, weights), scan_counts = (
        make_histogram_inputs(80_000, [8, 4, 2, 1]),
        [],
    )

    def histogram_spy(codes, *args):
        scan_counts.append(len(codes))
        return histogram(codes, *args)

    monkeypatch.setattr(histograms, "histogram", histogram_spy)
    tree_histograms(bins, BIN_COUNTS, assignments, weights, count_rows=False)
    assert sum(scan_counts) <= 4


def test_row_counts_and_sums_are_computed_in_same_scan(monkeypatch):
    (bins, assignments, weights), scan_counts = (
        make_histogram_inputs(80_000, [8, 4, 2, 1]),
        [],
    )

    def histogram_spy(codes, *args):
        scan_counts.append(len(codes))
        return histogram(codes, *args)

    monkeypatch.setattr(histograms, "histogram", histogram_spy)
    tree_histograms(bins, BIN_COUNTS, assignments, weights, count_rows=True)
    assert 0 < sum(scan_counts) <= 4
