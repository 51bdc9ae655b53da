"""Sparse, class-balanced logistic regression by reweighted least squares (Friedman et al. 2010).

Each iteration computes the loss, gradient and Hessian for all cohorts in one Spark aggregation.
Minimizing the resulting small penalized quadratic gives the next coefficients. Convergence takes
about eight iterations; MLlib's quasi-Newton solver is far slower and fits one model at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from natalink.models.blocks import ClassSizes, TrainingSet, group_rows_by_cohort
from natalink.models.fitted import LinearModel, sigmoid
from natalink.names import COHORT, FEATURES, LABEL
from natalink.operators.profile import unit_variance_scale
from natalink.runtime.matrices import as_matrix
from natalink.runtime.session import ship_package

STEP_TOLERANCE = 1e-8
_MAX_SWEEPS = 1000
# Singular value cutoff, relative to the largest. Smaller values indicate collinear features.
_FLAT_CURVATURE = 1e-11


@dataclass(frozen=True)
class SparseLogistic:
    """Minimizes the L1 norm of the coefficients plus ``c`` times the weighted logistic loss.

    Features are scaled to unit variance, and both classes have equal total weight. With a single
    class there is no minimum: the model then predicts that class, and its objective is NaN.
    """

    c: float = 0.1
    max_iterations: int = 6000

    def fit(self, data: TrainingSet, seed: int) -> dict[int, LinearModel]:
        ship_package(data.spark)
        solvers = {
            c: _NewtonSolver(self.c, data.sizes[c], data.n_features)
            for c in data.cohorts
        }
        values = data.examples.select(
            COHORT, F.posexplode(FEATURES).alias("place", "value")
        )
        moments = values.groupBy(COHORT, "place").agg(
            F.avg("value"), unit_variance_scale("value")
        )
        for cohort, feature, mean, scale in moments.collect():
            solvers[cohort].mean[feature], solvers[cohort].scale[feature] = mean, scale
        for _ in range(self.max_iterations):
            running = {
                cohort: solver
                for cohort, solver in solvers.items()
                if not solver.is_done
            }
            if not running:
                break
            for cohort, sums in _sum_derivatives(data, running).items():
                running[cohort].update(sums)
        return {cohort: solver.model() for cohort, solver in solvers.items()}


def _sum_derivatives(
    data: TrainingSet, solvers: dict[int, _NewtonSolver]
) -> dict[int, np.ndarray]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            features = as_matrix(batch[FEATURES])
            labels = batch[LABEL].to_numpy()
            for cohort, cohort_rows in group_rows_by_cohort(batch, solvers):
                sums = solvers[cohort].derivatives(
                    features[cohort_rows], labels[cohort_rows]
                )
                totals[cohort] = totals.get(cohort, 0) + sums
        for cohort, sums in totals.items():
            indices = np.arange(len(sums))
            cohorts = np.full(len(sums), cohort)
            yield pa.record_batch({COHORT: cohorts, "place": indices, "sum": sums})

    train_df = data.rows_of(list(solvers)).select(COHORT, LABEL, FEATURES)
    partial_sums = train_df.mapInArrow(
        aggregate_partition, f"{COHORT} int, place long, sum double"
    )
    totals = (
        partial_sums.groupBy(COHORT, "place").agg(F.sum("sum").alias("sum")).toArrow()
    )
    ordered = totals.sort_by([(COHORT, "ascending"), ("place", "ascending")])[
        "sum"
    ].to_numpy()
    return dict(zip(sorted(solvers), ordered.reshape(len(solvers), -1)))


class _NewtonSolver:
    """Proximal Newton solver for one cohort. Index 0 of each weight vector is the intercept.

    Features are centred, which improves convergence and affects only the intercept.
    """

    def __init__(self, c: float, sizes: ClassSizes, n_features: int):
        self.c, self.sizes = c, sizes
        self.mean = np.zeros(n_features)
        self.scale = np.ones(n_features)
        self.best, self.trial = np.zeros((2, n_features + 1))
        self.objective = math.nan
        self.is_done = 0 in sizes
        if self.is_done:
            self.best[0] = math.inf if sizes.positives else -math.inf

    def derivatives(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a batch's loss, gradient and Hessian at the trial weights as one flat vector.

        Runs on the executors.
        """
        design = np.column_stack(
            [np.ones(len(labels)), (features - self.mean) / self.scale]
        )
        weight = self.c * sum(self.sizes) / (2 * np.take(self.sizes, labels))
        log_odds = design @ self.trial
        probability = sigmoid(log_odds)
        loss = weight @ np.logaddexp(0, np.where(labels, -log_odds, log_odds))
        hessian = (design.T * (weight * probability * (1 - probability))) @ design
        return np.concatenate(
            [[loss], (weight * (probability - labels)) @ design, hessian.ravel()]
        )

    def update(self, sums: np.ndarray) -> None:
        """Accept the trial and take a Newton step, or halve the step if the objective increased."""
        n_weights = len(self.trial)
        objective = sums[0] + np.abs(self.trial[1:]).sum()
        if objective > self.objective * (1 + 1e-12):
            self.trial = (self.trial + self.best) / 2
        else:
            self.is_done = objective >= self.objective
            self.best, self.objective = self.trial, objective
            gradient = sums[1 : 1 + n_weights]
            hessian = sums[1 + n_weights :].reshape(n_weights, n_weights)
            self.trial = _minimize_quadratic(self.best, gradient, hessian)
        self.is_done |= np.abs(self.trial - self.best).max() < STEP_TOLERANCE

    def model(self) -> LinearModel:
        intercept = self.best[0] - self.best[1:] @ (self.mean / self.scale)
        return LinearModel(
            self.scale, self.best[1:], float(intercept), float(self.objective)
        )


def _minimize_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by coordinate descent. The intercept is not penalized."""
    weights = start.copy()
    current_gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        previous = weights.copy()
        for index in np.flatnonzero(hessian.diagonal() > 0):
            numerator = hessian[index, index] * weights[index] - current_gradient[index]
            if index:
                numerator -= min(max(numerator, -1.0), 1.0)
            new_weight = numerator / hessian[index, index]
            current_gradient += (new_weight - weights[index]) * hessian[index]
            weights[index] = new_weight
        if (
            np.abs(weights - previous).max()
            <= 1e-4 * np.abs(weights - start).max() + 1e-14
        ):
            exact = _solve_active_set(weights, current_gradient, hessian)
            has_stalled = (
                np.abs(exact - weights).max() > 0.25 * np.abs(weights - start).max()
            )
            return exact if has_stalled else weights
    return _solve_active_set(weights, current_gradient, hessian)


def _solve_active_set(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimize over the active set with fixed signs, zeroing any weight that would change sign.

    Coordinate descent converges slowly on nearly collinear features, and an inexact solution
    costs extra passes over the data.
    """
    for _ in weights:
        signs = np.append(0, np.sign(weights[1:]))
        active = np.flatnonzero(np.append(1, signs[1:]))
        active_hessian = hessian[np.ix_(active, active)]
        step = np.zeros(len(weights))
        step[active] = np.linalg.lstsq(
            active_hessian, -(gradient + signs)[active], _FLAT_CURVATURE
        )[0]
        crossing = np.flatnonzero(signs * (weights + step) < 0)
        if not len(crossing):
            return weights + step
        step_sizes = -weights[crossing] / step[crossing]
        weights = weights + step_sizes.min() * step
        gradient = gradient + step_sizes.min() * (hessian @ step)
        weights[crossing[step_sizes.argmin()]] = 0
    return weights
