"""Queries that compute model evaluation metrics from logged validation scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalink.operators import metrics
from natalink.operators.columns import columns_except
from natalink.plans.study import METRICS_TABLE
from natalink.queries.shared import output_path
from natalink.runtime.scratch import checkpoint
from natalink.sources.layouts import SCORES_TABLE
from natalink.sources.sinks import write_result
from natalink.sources.tables import table_path

MODEL_KEYS = ("run_name", "modelo")
FOLD_KEYS = (*MODEL_KEYS, "fold")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and rates per model and fold, at a threshold of 0.5."""
    return metrics.confusion_metrics(_read_fold_scores(spark, data_dir), FOLD_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve per model and fold, with one point per distinct score."""
    return metrics.pr_curve(_read_fold_scores(spark, data_dir), FOLD_KEYS)


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and fold."""
    return metrics.auc_metrics(_read_fold_scores(spark, data_dir), FOLD_KEYS).drop(
        "auc_pr"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and positive class prevalence per model and fold."""
    auc_df = metrics.auc_metrics(_read_fold_scores(spark, data_dir), FOLD_KEYS)
    return auc_df.selectExpr(
        *FOLD_KEYS, "n_pos / (n_pos + n_neg) AS prevalence", "auc_pr"
    )


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the thresholds that maximize F1, recall and precision per model and fold."""
    return metrics.select_threshold(_read_fold_scores(spark, data_dir), FOLD_KEYS)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven metrics per model and fold, at the fold's F1-optimal threshold."""
    return metrics.binary_metrics(_read_fold_scores(spark, data_dir), FOLD_KEYS)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average fold metrics per model, flag each run's best model and also write the result as CSV."""
    mean_metrics = metrics.leaderboard(
        fold_metrics(spark, data_dir), ["run_name"], "modelo"
    )
    leaderboard = metrics.with_percentages(mean_metrics)
    leaderboard = checkpoint(
        leaderboard.select(*columns_except(leaderboard, ["is_best"]), "is_best")
    )
    write_result(leaderboard, output_path(spark, output, METRICS_TABLE), "csv")
    return leaderboard


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per model, over all its folds."""
    return metrics.estimate_auc_metrics(_read_fold_scores(spark, data_dir), MODEL_KEYS)


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and share of actual positives captured, per model and risk tier."""
    return metrics.tier_summary(_read_fold_scores(spark, data_dir), MODEL_KEYS)


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SCORES_TABLE))
