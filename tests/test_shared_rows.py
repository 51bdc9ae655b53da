"""Tests that rows shared across fits are sent to Python once and binned without binary search."""

from dataclasses import replace

import numpy as np
import pytest

from natalink.models.blocks import TrainingSet, to_bins
from natalink.models.validation import fitting_examples, fitting_rows
from natalink.plans.selection import CANDIDATES
from tests.support import frame


def test_shared_and_replicated_rows_produce_same_models(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 3))
    labels = features[:, 0] + rng.normal(size=300) > 0.5
    rows = [(n, 1 + n % 3, int(labels[n]), features[n].tolist()) for n in range(300)]
    folds_df = frame(
        spark, rows, "row_id long, fold int, bajo_peso int, features array<double>"
    )
    learners = replace(CANDIDATES["boosted_sqrt"], rounds=2), CANDIDATES["l1_logistic"]

    def fit_and_score(build_examples):
        with TrainingSet(build_examples(folds_df, [0, 1, 2]), [0, 1], 3) as data:
            fits = [learner.fit(data, seed=1) for learner in learners]
            row_counts = [data.rows_of(cohorts).count() for cohorts in ([0, 1], [1])]
        return row_counts, np.array(
            [fit[c].probability(features) for fit in fits for c in (0, 1)]
        )

    (shared_counts, actual), (replicated_counts, expected) = fit_and_score(
        fitting_rows
    ), fit_and_score(fitting_examples)
    assert (shared_counts, replicated_counts) == ([300, 200], [500, 200])
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("odd_value", [0.5, -0.0, np.inf, -np.inf, np.nan])
def test_binning_uses_binary_search_only_for_nan(monkeypatch, odd_value):
    edges = np.full((4, 254), np.inf)
    edges[1, 0], edges[2, :3], edges[3] = 0.5, [-np.inf, 0, 2], np.linspace(-2, 2, 254)
    features = np.random.default_rng(0).normal(size=(500, 4))
    features[::7] = odd_value
    expected = [
        np.searchsorted(feature_edges, values).tolist()
        for feature_edges, values in zip(edges, features.T)
    ]
    if not np.isnan(odd_value):
        monkeypatch.delattr(np, "searchsorted")
    assert to_bins(features, edges).tolist() == expected
