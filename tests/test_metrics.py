import numpy as np
import pytest

from natalink.operators import bounded, metrics
from natalink.queries import metrics as queries
from tests.support import assert_same_rows, frame, rows_of

VALID_PREDICTIONS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.7),
    (0, 0.7),
    (1, 0.4),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]
INVALID_PREDICTIONS = [(None, 0.5), (2, 0.5), (1, None), (1, float("nan")), (0, -0.1)]


def make_predictions_df(spark, **groups):
    rows = [
        (name, None if outcome is None else int(outcome), score)
        for name, pairs in groups.items()
        for outcome, score in pairs
    ]
    return frame(spark, rows, "g string, outcome int, probability double")


def test_metrics_and_thresholds_match_known_values(spark):
    df = make_predictions_df(spark, a=VALID_PREDICTIONS + INVALID_PREDICTIONS)
    expected = ("a", 0.4, 3, 2, 0, 3, 0.6, 1.0, 0.6, 0.75, 23 / 30, 0.7, 0.6)
    assert_same_rows(metrics.binary_metrics(df, ["g"]), [expected])
    assert_same_rows(metrics.binary_metrics(df, [], 0.35), [(0.35, *expected[2:])])
    thresholds = [
        ("a", "f1", 0.4, 5),
        ("a", "recall", 0.1, 8),
        ("a", "precision", 0.9, 1),
    ]
    assert_same_rows(metrics.select_threshold(df, ["g"]), thresholds)


def test_precision_threshold_falls_back_to_default(spark):
    df = make_predictions_df(spark, a=VALID_PREDICTIONS[1:])
    thresholds_df = metrics.select_threshold(df, ["g"], ["PRECISION"])
    assert_same_rows(thresholds_df, [("a", "precision", 0.5, 3)])
    with pytest.raises(ValueError, match="accuracy"):
        metrics.select_threshold(df, ["g"], ["accuracy"])


def test_single_class_has_confusion_counts_and_null_auc(spark):
    actual_df = metrics.binary_metrics(
        make_predictions_df(spark, a=[(0, 0.2), (0, 0.6)]), ["g"]
    )
    assert_same_rows(
        actual_df, [("a", 0.2, 0, 2, 0, 0, 0.0, 0.0, 0.0, 0.0, None, None, 0.0)]
    )


def test_auc_metrics_match_brute_force(spark):
    rng = np.random.default_rng(0)
    labels = rng.random(2000) < 0.1
    scores = np.round(np.clip(rng.normal(0.4 + 0.2 * labels, 0.2), 0, 1), 2)
    score_diffs = scores[labels, None] - scores[~labels]
    roc_auc = ((score_diffs > 0) + (score_diffs == 0) / 2).mean()
    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels]]
    )
    actual_df = metrics.auc_metrics(
        make_predictions_df(spark, a=zip(labels, scores)), ["g"]
    )
    assert_same_rows(
        actual_df, [("a", labels.sum(), (~labels).sum(), roc_auc, average_precision)]
    )


def test_large_counts_do_not_overflow(spark):
    large_counts = [count * 10**12 for count in (3, 2, 0, 3)]
    counts_df = frame(spark, [large_counts], "tp long, fp long, fn long, tn long")
    assert metrics.with_rates(counts_df).first().mcc == pytest.approx(0.6)


def test_leaderboard_breaks_ties_alphabetically(spark):
    df = make_predictions_df(
        spark, b=VALID_PREDICTIONS, c=VALID_PREDICTIONS, a=[(0, 0.5)]
    ).selectExpr("*", "length(g) AS run")
    ranked_df = metrics.leaderboard(
        metrics.binary_metrics(df, ["run", "g"]), ["run"], "g"
    )
    assert_same_rows(
        ranked_df.select("g", "is_best"), [("a", False), ("b", True), ("c", False)]
    )


def assert_estimates_match_exact(estimates, exact):
    for actual, expected in zip(rows_of(estimates), rows_of(exact), strict=True):
        assert actual[:-2] == expected[:-2]
        assert actual[-2:] == pytest.approx(expected[-2:], abs=0.002)


def test_auc_estimates_are_accurate_for_edge_case_distributions(spark, monkeypatch):
    rng = np.random.default_rng(1)

    def sample_predictions(positive_rate):
        labels = rng.random(40_000) < positive_rate
        return labels, 1 / (1 + np.exp(-rng.normal(2 * labels)))

    (labels, scores), (rare_labels, rare_scores) = sample_predictions(
        0.3
    ), sample_predictions(0.001)
    df = make_predictions_df(
        spark,
        plain=zip(labels, scores),
        narrow=zip(labels, 0.5 + scores * 1e-9),
        tied=zip(labels, np.where(scores < 0.8, np.round(scores, 1), scores)),
        rare=zip(rare_labels, rare_scores),
        negatives=[(0, 0.1), (0, 0.2)],
    ).checkpoint()
    exact = metrics.auc_metrics(df, ["g"]).toArrow()
    estimates = metrics.estimate_auc_metrics(df, ["g"]).toArrow()
    assert_estimates_match_exact(estimates, exact)

    extra_groups_df = make_predictions_df(
        spark, **{f"other {i}": [(1, 0.5)] for i in range(3000)}
    )
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 2)
    all_estimates_df = metrics.estimate_auc_metrics(df.union(extra_groups_df), ["g"])
    assert_same_rows(all_estimates_df.filter("g NOT LIKE 'other%'"), estimates)


def test_auc_estimates_are_accurate_for_fold_scores(spark, odd):
    scores_df = spark.read.parquet(f"{odd}/fold_scores.parquet")
    exact_df = metrics.auc_metrics(scores_df, queries.MODEL_KEYS)
    assert_estimates_match_exact(queries.approx_ranking_areas(spark, odd), exact_df)
