"""Compare four classifiers of low birth weight, and refit the best."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.models.blocks import TrainingSet
from natalink.models.boosting import BoostedTrees
from natalink.models.fitted import Learner, Model, score
from natalink.models.forest import BalancedForest
from natalink.models.logistic import SparseLogistic
from natalink.models.stopping import boost_with_early_stopping
from natalink.models.trees import SplitRule
from natalink.models.validation import (
    ALL_FOLDS,
    FOLD,
    MODEL,
    fitting_examples,
    fitting_rows,
    held_out_rows,
    out_of_fold_scores,
)
from natalink.names import BIRTH_ROW, COHORT, FEATURES, LABEL, ROW_ID
from natalink.operators import metrics
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.packing import packed_columns
from natalink.operators.resampling import rebalance
from natalink.operators.sampling import FOLDS, SEED
from natalink.plans.scoring import RiskModel
from natalink.plans.training import (
    PreparedDataset,
    assign_folds,
    prepare_unsplit,
    with_row_id,
)
from natalink.runtime.scratch import checkpoint
from natalink.runtime.session import run_concurrently

# Hyperparameters used in the study.
CANDIDATES: Mapping[str, Learner] = {
    "balanced_forest": BalancedForest(trees=600, max_depth=8, min_leaf_rows=5),
    "boosted_balanced": BoostedTrees(
        rounds=300,
        learning_rate=0.1,
        max_depth=6,
        max_leaves=24,
        balance=1.0,
        feature_share=0.7,
        rule=SplitRule(l1=0.5, l2=10.0, min_rows=35),
    ),
    "boosted_sqrt": BoostedTrees(
        rounds=500,
        learning_rate=0.05,
        max_depth=4,
        max_leaves=16,
        balance=0.5,
        row_share=0.6,
        feature_share=0.6,
        rule=SplitRule(l2=10.0, min_hessian=1.0),
    ),
    "l1_logistic": SparseLogistic(c=0.1, max_iterations=6000),
}
EVERY_FOLD = range(1, FOLDS + 1)


@dataclass(frozen=True)
class SelectionResult:
    """Mean cross-validation metrics for each candidate, and the refitted best model."""

    comparison: DataFrame
    winner: RiskModel


def fit_model(df: DataFrame, learner: Learner, seed: int = SEED) -> Model:
    """Fit a single learner on prepared rows."""
    examples = with_row_id(df).withColumn(COHORT, F.lit(ALL_FOLDS))
    with TrainingSet(examples, [ALL_FOLDS], _feature_count(df)) as training_set:
        return learner.fit(training_set, seed)[ALL_FOLDS]


def cross_validate(
    prepared: PreparedDataset,
    candidates: Mapping[str, Learner] = CANDIDATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each candidate's out-of-fold score for every training row."""
    folds_df = assign_folds(prepared.train, seed=seed)
    with _build_fold_training_set(folds_df, EVERY_FOLD) as training_set:
        return out_of_fold_scores(
            candidates, training_set, folds_df, [BIRTH_ROW, LABEL], seed
        )


def trace_early_stopping(
    prepared: PreparedDataset,
    candidates: Mapping[str, Learner] = CANDIDATES,
    seed: int = SEED,
) -> DataFrame:
    """Return held-out average precision per boosted candidate, fold and boosting round."""
    boosters = {
        name: learner
        for name, learner in candidates.items()
        if isinstance(learner, BoostedTrees)
    }
    folds_df = assign_folds(prepared.train, seed=seed)
    with _build_fold_training_set(folds_df, EVERY_FOLD) as training_set:
        fit = partial(
            boost_with_early_stopping,
            held_out=held_out_rows(folds_df, training_set),
            seed=seed,
        )
        results = run_concurrently(
            training_set.spark,
            (partial(fit, b, training_set) for b in boosters.values()),
        )
    rows = [
        (name, fold, round_no, auc_pr, round_no == trace.best_round)
        for name, (_, traces) in zip(boosters, results)
        for fold, trace in traces.items()
        for round_no, auc_pr in enumerate(trace.areas, 1)
    ]
    schema = f"{MODEL} string, {FOLD} int, round_no int, auc_pr double, is_best boolean"
    return create_local_dataframe(folds_df.sparkSession, rows, schema)


def train_and_select(
    prepared: PreparedDataset,
    candidates: Mapping[str, Learner] = CANDIDATES,
    seed: int = SEED,
    threshold_metric: str = "f1",
    resample: bool = False,
) -> SelectionResult:
    """Run five-fold cross-validation and refit the candidate with the best average precision.

    The decision threshold is the mean of its per-fold optimal thresholds. With ``resample``, the
    training rows of each fit are rebalanced first; validation rows are never resampled. The test
    split is not used.
    """
    metrics.check_threshold_metric(threshold_metric)
    folds_df = assign_folds(prepared.train, seed=seed)
    cohorts = [ALL_FOLDS, *EVERY_FOLD]
    examples = fitting_rows(folds_df, cohorts)
    count_columns = []
    if resample:
        rebalanced = rebalance(fitting_examples(folds_df, cohorts), seed=seed)
        examples = rebalanced.filter("NOT removed")
        count_columns = _resampling_count_columns(folds_df, rebalanced)

    with TrainingSet(examples, EVERY_FOLD, _feature_count(folds_df)) as training_set:
        scores = out_of_fold_scores(candidates, training_set, folds_df, [LABEL], seed)
    run_scores = checkpoint(scores.withColumn("run", F.lit(seed)))
    fold_metrics = metrics.binary_metrics(
        run_scores, ["run", MODEL, FOLD], threshold_metric, LABEL
    )
    mean_metrics = metrics.leaderboard(fold_metrics, ["run"], MODEL).drop(
        "run", "n_folds"
    )
    comparison = checkpoint(mean_metrics.select("*", *count_columns))
    best = comparison.filter("is_best").first()
    if best is None:
        raise ValueError("There are no train rows to compare the models on")

    with TrainingSet(examples, [ALL_FOLDS], _feature_count(folds_df)) as training_set:
        model = candidates[best[MODEL]].fit(training_set, seed)[ALL_FOLDS]
    threshold = best["threshold"]
    best_model = RiskModel(
        best[MODEL], model, threshold, prepared.features, prepared.preparation
    )
    return SelectionResult(comparison, best_model)


def fit_for_scoring(
    master: DataFrame,
    name: str = "boosted_sqrt",
    candidates: Mapping[str, Learner] = CANDIDATES,
    seed: int = SEED,
) -> RiskModel:
    """Fit the preprocessing and one candidate on all of ``master``, for scoring new births.

    The threshold maximizes F1 on one of five folds, scored by a second model fitted on the rest.
    """
    prepared = prepare_unsplit(master)
    held_out_fold = 1
    folds_df = assign_folds(prepared.table, seed=seed)
    with _build_fold_training_set(folds_df, [ALL_FOLDS, held_out_fold]) as training_set:
        models = candidates[name].fit(training_set, seed)
    probability = score(master.sparkSession, models[held_out_fold], FEATURES).alias(
        metrics.SCORE
    )
    scores = checkpoint(
        folds_df.filter(F.col(FOLD) == held_out_fold).select(FOLD, LABEL, probability)
    )
    best = metrics.select_threshold(scores, [FOLD], ["f1"], LABEL).first()
    threshold = best["threshold"] if best else metrics.DEFAULT_THRESHOLD
    return RiskModel(
        name, models[ALL_FOLDS], threshold, prepared.features, prepared.preparation
    )


def _feature_count(df: DataFrame) -> int:
    return len(packed_columns(df)[FEATURES])


def _build_fold_training_set(folds_df: DataFrame, cohorts) -> TrainingSet:
    return TrainingSet(
        fitting_rows(folds_df, cohorts), cohorts, _feature_count(folds_df)
    )


def _resampling_count_columns(folds_df: DataFrame, rebalanced: DataFrame) -> list:
    """Return literal columns with the validation, added and removed row counts over all folds."""
    fold_examples = rebalanced.filter(F.col(COHORT) != ALL_FOLDS)
    n_added, n_removed = fold_examples.agg(
        F.count_if(F.col(ROW_ID) < 0), F.count_if("removed")
    ).first()
    counts = {
        "n_validated": folds_df.count(),
        "n_added": n_added,
        "n_removed": n_removed,
    }
    return [F.lit(count).cast("long").alias(name) for name, count in counts.items()]
