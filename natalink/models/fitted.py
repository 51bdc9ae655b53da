"""Fitted classifiers. Model size depends on the hyperparameters, never on the number of rows."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from natalink.models.blocks import TrainingSet, to_bins
from natalink.models.trees import Trees
from natalink.runtime.matrices import as_lists, as_matrix
from natalink.runtime.session import ship_package

# Each tree split has a fixed scoring overhead that a single Arrow batch is too small to amortize.
ROWS_PER_SCORING = 1 << 15


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble whose raw score is either a probability or log-odds."""

    edges: np.ndarray
    trees: Trees
    offset: float
    is_log_odds: bool

    def probability(self, features: np.ndarray) -> np.ndarray:
        raw_scores = self.trees.add_to(self.offset, to_bins(features, self.edges))
        return sigmoid(raw_scores) if self.is_log_odds else np.clip(raw_scores, 0, 1)

    def staged_probability(self, bins: np.ndarray, start: int) -> Iterator[np.ndarray]:
        """Yield boosted probabilities for binned rows after each tree, from index ``start`` on."""
        raw_scores = self.trees.between(0, start).add_to(self.offset, bins)
        for tree in range(start, self.trees.size):
            raw_scores = self.trees.between(tree, tree + 1).add_to(raw_scores, bins)
            yield sigmoid(raw_scores)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain."""
        gains = np.bincount(
            self.trees.feature.ravel(), self.trees.gain.ravel(), len(self.edges)
        )
        return gains / (gains.sum() or 1)

    def tally(self, features: np.ndarray) -> np.ndarray:
        """Count the training rows in each leaf, as required by :meth:`contributions`."""
        bins = to_bins(features, self.edges)
        n_leaves = self.trees.value.shape[1]
        assignments = (self.trees.leaves(bins, tree) for tree in range(self.trees.size))
        return np.concatenate(
            [np.bincount(leaves, minlength=n_leaves) for leaves in assignments]
        )

    def contributions(
        self, features: np.ndarray, stats: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean raw training score and each row's feature contributions relative to it.

        A node's value is the mean output of the training rows that reach it. Each split on a row's
        decision path attributes the child's value minus the parent's to the split feature. This
        depends only on the row's leaf, so paths are traversed once per leaf.
        """
        bins = to_bins(features, self.edges)
        depth = self.trees.depth
        means = self.trees.node_means(stats)
        attributions = np.zeros(bins.shape)
        leaves = np.arange(1 << depth)
        paths = (leaves + (1 << depth)) >> np.arange(depth, -1, -1)[:, None]
        for tree, (feature, mean) in enumerate(zip(self.trees.feature, means)):
            by_leaf = np.zeros((len(bins), len(leaves)))
            row_leaves = self.trees.leaves(bins, tree)
            np.add.at(
                by_leaf, (feature[paths[:-1]], leaves), np.diff(mean[paths], axis=0)
            )
            for feature_idx in np.flatnonzero(by_leaf.any(axis=1)).tolist():
                attributions[feature_idx] += by_leaf[feature_idx][row_leaves]
        return self.offset + means[:, 1].sum(), np.ascontiguousarray(attributions.T)


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model on features divided by ``scale``."""

    scale: np.ndarray
    coefficients: np.ndarray
    intercept: float
    objective: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        terms = zip(self.coefficients / self.scale, features.T, strict=True)
        return sigmoid(
            sum((weight * values for weight, values in terms), self.intercept)
        )

    def importances(self) -> np.ndarray:
        return np.abs(self.coefficients)

    def tally(self, features: np.ndarray) -> np.ndarray:
        """Return the per-feature sums followed by the row count."""
        return np.append(features.sum(axis=0), len(features))

    def contributions(
        self, features: np.ndarray, stats: np.ndarray
    ) -> tuple[float, np.ndarray]:
        weights = self.coefficients / self.scale
        means = stats[:-1] / max(stats[-1], 1)
        return self.intercept + weights @ means, (features - means) * weights


Model = TreeModel | LinearModel


class Learner(Protocol):
    def fit(self, data: TrainingSet, seed: int) -> dict[int, Model]:
        """Fit one model per cohort."""


def model_to_bytes(model: Model) -> bytes:
    """Serialize a model as plain NumPy arrays, so that loading it never executes code."""
    fields = dict(vars(model))
    if isinstance(model, TreeModel):
        fields |= fields.pop("trees")._asdict()
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **fields)
    return buffer.getvalue()


def model_from_bytes(content: bytes) -> Model:
    with np.load(io.BytesIO(content), allow_pickle=False) as archive:
        fields = {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }
    if "coefficients" in fields:
        return LinearModel(**fields)
    trees = Trees(*(fields.pop(name) for name in Trees._fields))
    return TreeModel(trees=trees, **fields)


def score(spark: SparkSession, model: Model, features: Column | str) -> Column:
    """Return a column of predicted probabilities for a batch or streaming DataFrame."""
    return scores_by_cohort(spark, [{0: model}], F.lit(0), features)[0]


def scores_by_cohort(
    spark: SparkSession,
    fits: Sequence[Mapping[int, Model]],
    cohort: Column | str,
    features: Column | str,
) -> Column:
    """Return an array column with one probability per fit, using the model for the row's cohort."""
    ship_package(spark)
    broadcast_fits = spark.sparkContext.broadcast([dict(models) for models in fits])

    @F.arrow_udf("array<double>")
    def probabilities(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _score_batches(broadcast_fits.value, batches)

    return probabilities(cohort, features)


def _score_batches(
    fits: Sequence[Mapping[int, Model]], batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    for batch_group in _group_batches(batches):
        row_cohorts = np.concatenate([cohorts.to_numpy() for cohorts, _ in batch_group])
        matrix = np.vstack([as_matrix(features) for _, features in batch_group])
        scores = np.empty((len(row_cohorts), len(fits)))
        for cohort in np.unique(row_cohorts):
            rows = matrix[row_cohorts == cohort]
            for fit_idx, models in enumerate(fits):
                scores[row_cohorts == cohort, fit_idx] = models[cohort].probability(
                    rows
                )
        yield as_lists(scores.ravel(), np.full(len(row_cohorts), len(fits)))


def _group_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[list[tuple]]:
    """Group consecutive batches to at least ``ROWS_PER_SCORING`` rows, then yield any remainder."""
    buffer, n_buffered = [], 0
    for batch in batches:
        if len(batch[0]):
            buffer.append(batch)
            n_buffered += len(batch[0])
        if n_buffered >= ROWS_PER_SCORING:
            yield buffer
            buffer, n_buffered = [], 0
    if buffer:
        yield buffer
