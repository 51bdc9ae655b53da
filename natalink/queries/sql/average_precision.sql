-- The mean, over the positives, of the precision at their score.
SELECT run_name, modelo, fold, n_pos / (n_pos + n_neg) AS prevalence,
    CASE WHEN n_pos > 0 AND n_neg > 0 THEN sum(pos * tp / (tp + fp)) / n_pos END AS auc_pr
FROM {score_curve}
GROUP BY run_name, modelo, fold, n_pos, n_neg
