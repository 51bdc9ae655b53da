"""Tests that models score multiple Arrow batches per call."""

import numpy as np
import pyarrow as pa
import pytest

from natalink.models import fitted
from natalink.models.fitted import LinearModel, score, scores_by_cohort, sigmoid


def make_linear_model(slope):
    return LinearModel(np.ones(1), np.array([slope]), 0.0, 0.0)


def test_small_batches_are_coalesced_into_bounded_chunks(monkeypatch):
    original_probability = LinearModel.probability
    chunk_sizes = []

    def spy_probability(self, features):
        chunk_sizes.append(len(features))
        return original_probability(self, features)

    monkeypatch.setattr(LinearModel, "probability", spy_probability)
    monkeypatch.setattr(fitted, "ROWS_PER_SCORING", 25)
    cohorts = pa.array([0] * 70)
    feature_vectors = pa.array([[n / 70] for n in range(70)])
    batches = (
        (cohorts[n : n + 10], feature_vectors[n : n + 10]) for n in range(0, 80, 10)
    )
    actual = pa.concat_arrays(
        fitted._score_batches([{0: make_linear_model(1.0)}], batches)
    )
    assert actual.flatten().to_pylist() == pytest.approx(sigmoid(np.arange(70) / 70))
    assert chunk_sizes == [30, 30, 10]


def test_scores_align_with_rows_across_batches(spark):
    num_rows = 90_000
    models = [
        {0: make_linear_model(1.0), 1: make_linear_model(2.0)},
        {0: make_linear_model(-1.0), 1: make_linear_model(-2.0)},
    ]
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id", f"array(id / {num_rows}) AS features"
    )
    scores = scores_by_cohort(spark, models, df.id % 2, "features")
    scored_df = df.select(
        "id", scores[0], scores[1], score(spark, make_linear_model(3.0), "features")
    )
    _, *actual = (
        scored_df.toDF("id", "one", "other", "alone").toArrow().sort_by("id").columns
    )
    values = np.arange(num_rows) / num_rows
    slopes = 1 + np.arange(num_rows) % 2
    expected = sigmoid(np.array([slopes * values, -slopes * values, 3 * values]))
    assert np.allclose(
        [column.to_numpy() for column in actual], expected, rtol=0, atol=1e-12
    )
