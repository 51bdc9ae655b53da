"""Cross-validation. All folds are cohorts of one table, and share each Spark job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.models.blocks import TrainingSet
from natalink.models.boosting import BoostedTrees
from natalink.models.fitted import Learner, Model, scores_by_cohort
from natalink.models.stopping import boost_with_early_stopping
from natalink.names import COHORT, FEATURES
from natalink.operators.metrics import SCORE
from natalink.runtime.session import run_concurrently

FOLD = "fold"
MODEL = "modelo"
ALL_FOLDS = 0


def fitting_rows(folded: DataFrame, cohorts: Sequence[int]) -> DataFrame:
    """Add an array column of the cohorts that train on each row.

    Cohort ``f`` trains on the rows outside fold ``f``; ``ALL_FOLDS`` trains on every row.
    """
    return folded.withColumn(COHORT, F.array_remove(F.lit(list(cohorts)), F.col(FOLD)))


def fitting_examples(folded: DataFrame, cohorts: Sequence[int]) -> DataFrame:
    """Explode :func:`fitting_rows` into one row per example and cohort."""
    return fitting_rows(folded, cohorts).withColumn(COHORT, F.explode(COHORT))


def held_out_rows(folded: DataFrame, data: TrainingSet) -> TrainingSet:
    """Return the held-out fold for each cohort of ``data``."""
    return TrainingSet(
        folded.withColumn(COHORT, F.col(FOLD)), data.cohorts, data.n_features
    )


def out_of_fold_scores(
    learners: Mapping[str, Learner],
    data: TrainingSet,
    folded: DataFrame,
    keep: Sequence[str],
    seed: int,
) -> DataFrame:
    """Predict each row's ``probability`` with every learner, trained without that row's fold."""
    held_out = held_out_rows(folded, data)

    def fit(learner: Learner) -> dict[int, Model]:
        if isinstance(learner, BoostedTrees):
            return boost_with_early_stopping(learner, data, held_out, seed)[0]
        return learner.fit(data, seed)

    models = run_concurrently(
        data.spark, (partial(fit, learner) for learner in learners.values())
    )
    scores = scores_by_cohort(data.spark, models, FOLD, FEATURES)
    scores_by_model = F.map_from_arrays(F.lit(list(learners)), scores)
    scored = folded.select(FOLD, *keep, F.explode(scores_by_model).alias(MODEL, SCORE))
    return scored.select(MODEL, FOLD, *keep, SCORE)
