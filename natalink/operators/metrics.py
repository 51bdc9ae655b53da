"""Exact binary classification metrics, computed for any number of models and folds at once.

Every operator takes scored rows, the grouping columns ``by``, a 0/1 ``label`` and a ``score``.
Rows whose label is not 0 or 1, or whose score is not a valid probability, are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalink.functions.numbers import (
    format_percent,
    ratio_or_zero,
    reproducible_mean,
    sum_of_shares,
)
from natalink.functions.ordering import fraction_sort_key
from natalink.functions.outcome import is_probability, risk_tier
from natalink.operators.joins import join_dimension
from natalink.operators.running import running_totals_by_value
from natalink.runtime.scratch import checkpoint

OUTCOME, SCORE = "outcome", "probability"
DEFAULT_THRESHOLD = 0.5
THRESHOLD_METRICS = ("f1", "recall", "precision")
COUNTS = ("tp", "fp", "fn", "tn")
SHARE_METRICS = ("precision", "recall", "specificity", "f1", "auc_roc", "auc_pr")
METRICS = (*SHARE_METRICS, "mcc")

# Approximate AUC bins each group's scores at 2^11 - 1 quantiles of the positive-class scores.
_CUT_BITS = 11


def filter_valid_scores(
    df: DataFrame, by: Sequence[str], label: str = OUTCOME, score: str = SCORE
) -> DataFrame:
    """Return ``by``, ``is_positive`` and ``score`` for rows with a valid label and score."""
    valid_df = df.filter(df[label].isin(0, 1) & is_probability(score))
    return valid_df.select(
        *by, (df[label] == 1).alias("is_positive"), df[score].alias("score")
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the metrics derived from the confusion matrix; a zero denominator yields 0."""
    # Use doubles because the product of the four marginal totals overflows a long.
    marginal_product = "double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)"
    return counts.withColumns(
        {
            "precision": ratio_or_zero("tp", "tp + fp"),
            "recall": ratio_or_zero("tp", "tp + fn"),
            "specificity": ratio_or_zero("tn", "tn + fp"),
            "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
            "mcc": ratio_or_zero(
                "double(tp) * tn - double(fp) * fn", f"sqrt({marginal_product})"
            ),
        }
    )


def confusion_metrics(
    df: DataFrame,
    by: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    label: str = OUTCOME,
    score: str = SCORE,
) -> DataFrame:
    """Compute the confusion matrix and its rates, predicting positive if ``score >= threshold``."""
    predicted = F.col("score") >= threshold
    actual = F.col("is_positive")
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    counts = (
        F.count_if(cond).alias(name)
        for name, cond in zip(COUNTS, conditions, strict=True)
    )
    return with_rates(
        filter_valid_scores(df, by, label, score).groupBy(*by).agg(*counts)
    )


def score_curve(
    df: DataFrame, by: Sequence[str], label: str = OUTCOME, score: str = SCORE
) -> DataFrame:
    """Return class counts per group and distinct score, with the score named ``threshold``.

    ``pos`` and ``neg`` count the rows with that score, ``tp`` and ``fp`` those with at least that
    score, and ``n_pos`` and ``n_neg`` the whole group.
    """
    scores = filter_valid_scores(df, by, label, score)
    return _to_score_curve(
        running_totals_by_value(
            _count_classes(scores, [*by, "score"]),
            by,
            "score",
            ["pos", "neg"],
            True,
            probe=scores,
        )
    )


def pr_curve(
    df: DataFrame, by: Sequence[str], label: str = OUTCOME, score: str = SCORE
) -> DataFrame:
    """Compute precision, recall and F1 at every distinct score; tied scores share one point."""
    return score_curve(df, by, label, score).select(
        *by,
        "threshold",
        "tp",
        "fp",
        ratio_or_zero("tp", "tp + fp").alias("precision"),
        ratio_or_zero("tp", "n_pos").alias("recall"),
        ratio_or_zero("2 * tp", "tp + fp + n_pos").alias("f1"),
    )


def auc_metrics(
    df: DataFrame, by: Sequence[str], label: str = OUTCOME, score: str = SCORE
) -> DataFrame:
    """Compute class counts, ROC AUC and average precision; both AUCs are null if a class is absent.

    Ties get half credit in ``auc_roc``. ``auc_pr`` is stepwise, unlike MLlib's trapezoidal area.
    """
    return score_curve(df, by, label, score).groupBy(*by).agg(*_auc_aggregates())


def check_threshold_metric(metric: str) -> str:
    if metric.lower() not in THRESHOLD_METRICS:
        raise ValueError(
            f"The metric must be one of {THRESHOLD_METRICS}, not {metric!r}"
        )
    return metric.lower()


def select_threshold(
    df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = THRESHOLD_METRICS,
    label: str = OUTCOME,
    score: str = SCORE,
) -> DataFrame:
    """Return the best ``threshold`` and its predicted-positive count per group and metric.

    Ties go to the lowest score. For precision, use the lowest threshold with a precision of 1,
    falling back to 0.5 if there is none.
    """
    metrics = list(dict.fromkeys(map(check_threshold_metric, metrics)))
    points = (_best_operating_point(metric).alias(metric) for metric in metrics)
    best_points = score_curve(df, by, label, score).groupBy(*by).agg(*points)
    return best_points.unpivot(list(by), metrics, "metric", "point").select(
        *by, "metric", "point.threshold", F.expr("point.tp + point.fp AS n_flagged")
    )


def binary_metrics(
    df: DataFrame,
    by: Sequence[str],
    threshold: float | str = "f1",
    label: str = OUTCOME,
    score: str = SCORE,
) -> DataFrame:
    """Compute the confusion matrix and all metrics at a fixed or metric-optimized threshold."""
    if isinstance(threshold, str):
        point = _best_operating_point(check_threshold_metric(threshold))
    else:
        point = _operating_point_at(threshold)
    summary = (
        score_curve(df, by, label, score)
        .groupBy(*by)
        .agg(point.alias("point"), *_auc_aggregates())
    )
    counts = summary.selectExpr(
        "*", "point.*", "n_pos - point.tp AS fn", "n_neg - point.fp AS tn"
    )
    return with_rates(counts).select(*by, "threshold", *COUNTS, *METRICS)


def leaderboard(
    fold_metrics: DataFrame, run_cols: Sequence[str], model_col: str
) -> DataFrame:
    """Compute unweighted means across folds, ignoring nulls, and flag each run's best model.

    The best model has the highest average precision; ties are broken by ascending model name.
    """
    means = fold_metrics.groupBy(*run_cols, model_col).agg(
        F.count("*").alias("n_folds"),
        *(reproducible_mean(name).alias(name) for name in (*METRICS, "threshold")),
    )
    rank_window = Window.partitionBy(*run_cols).orderBy(
        F.desc_nulls_last("auc_pr"), model_col
    )
    return means.withColumn("is_best", F.row_number().over(rank_window) == 1)


def with_percentages(metrics: DataFrame) -> DataFrame:
    """Add ``<metric>_pct`` columns, formatted as percentage strings for reporting."""
    return metrics.withColumns(
        {f"{name}_pct": format_percent(name) for name in SHARE_METRICS}
    )


def tier_summary(
    df: DataFrame, by: Sequence[str], label: str = OUTCOME, score: str = SCORE
) -> DataFrame:
    """Summarize each risk tier's row count, positive count and share of the group's positives."""
    scores = filter_valid_scores(df, by, label, score)
    tiers = scores.groupBy(*by, risk_tier("score").alias("risk_tier")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(is_positive) AS n_pos"),
        F.expr("count_if(is_positive) / count(*) AS observed_rate"),
        F.expr("avg(score) AS mean_probability"),
    )
    total_positives = F.sum("n_pos").over(Window.partitionBy(*by))
    return tiers.withColumn(
        "share_of_positives", F.try_divide("n_pos", total_positives)
    )


def estimate_auc_metrics(
    df: DataFrame, by: Sequence[str], label: str = OUTCOME, score: str = SCORE
) -> DataFrame:
    """Approximate :func:`auc_metrics` in two scans that shuffle only sketches and bin counts.

    Each group's scores are binned at quantiles of its positive-class scores. Each bin edge gets
    its own bin, so heavily tied scores stay exact, and a bin between two edges holds at most about
    1/2000 of the positives. This bounds the error regardless of the score range.
    """
    scores = filter_valid_scores(df, by, label, score)
    probabilities = ", ".join(
        f"{i / (2**_CUT_BITS - 2)}D" for i in range(2**_CUT_BITS - 1)
    )
    quantiles = F.expr(
        f"percentile_approx(score, array({probabilities}), {16 * 2**_CUT_BITS})"
    )
    keyed = scores.withColumn("_group", F.struct(F.lit(0), *by))
    positives = keyed.filter("is_positive")
    bin_edges = positives.groupBy("_group").agg(
        F.array_distinct(quantiles).alias("cuts")
    )
    binned = join_dimension(keyed, checkpoint(bin_edges), ["_group"], "left")
    binned = binned.withColumn("passed", F.lit(0))
    for step in (1 << bit for bit in reversed(range(_CUT_BITS))):
        binary_search_sql = (
            f"passed + IF(get(cuts, passed + {step - 1}) <= score, {step}, 0)"
        )
        binned = binned.withColumn("passed", F.expr(binary_search_sql))
    binned = binned.withColumn(
        "score", F.expr("2 * passed - int(get(cuts, passed - 1) <=> score)")
    )

    running_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in ("pos", "neg")
    }
    totals |= {
        f"total_{name}": F.sum(name).over(total_window) for name in ("pos", "neg")
    }
    curve = _to_score_curve(_count_classes(binned, [*by, "score"]).withColumns(totals))
    return curve.groupBy(*by).agg(*_auc_aggregates())


def _count_classes(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by).agg(
        F.expr("count_if(is_positive) AS pos"),
        F.expr("count_if(NOT is_positive) AS neg"),
    )


def _to_score_curve(totals: DataFrame) -> DataFrame:
    return totals.withColumnsRenamed(
        {
            "score": "threshold",
            "running_pos": "tp",
            "running_neg": "fp",
            "total_pos": "n_pos",
            "total_neg": "n_neg",
        }
    )


def _auc_aggregates() -> list[Column]:
    """Return expressions that aggregate a score curve to class counts, ROC AUC and PR AUC."""

    def sum_area(segment_area_sql: str) -> Column:
        return sum_of_shares(f"IF(n_pos > 0 AND n_neg > 0, {segment_area_sql}, NULL)")

    return [
        F.expr("coalesce(max(n_pos), 0) AS n_pos"),
        F.expr("coalesce(max(n_neg), 0) AS n_neg"),
        sum_area("neg / n_neg * ((tp - pos / 2) / n_pos)").alias("auc_roc"),
        sum_area("pos / n_pos * (tp / (tp + fp))").alias("auc_pr"),
    ]


def _operating_point_at(threshold: float) -> Column:
    """Aggregate a score curve to the (threshold, tp, fp) at a fixed threshold."""
    predicted = F.col("threshold") >= threshold
    counts = (
        F.coalesce(F.max(F.when(predicted, F.col(c))), F.lit(0)).alias(c)
        for c in ("tp", "fp")
    )
    return F.struct(F.lit(float(threshold)).alias("threshold"), *counts)


def _best_operating_point(metric: str) -> Column:
    """Aggregate a score curve to the (threshold, tp, fp) that is best for the metric."""
    point = F.struct("threshold", "tp", "fp")
    if metric == "recall":
        return F.min(point)
    if metric == "precision":
        return F.coalesce(
            F.min(F.when(F.col("fp") == 0, point)),
            _operating_point_at(DEFAULT_THRESHOLD),
        )
    # F1 can only peak at a positive row's score, so skip the expensive exact sort key elsewhere.
    f1_sort_key = F.when(F.col("pos") > 0, fraction_sort_key("tp", "tp + fp + n_pos"))
    return F.max_by(point, F.struct(f1_sort_key, -F.col("threshold")))
