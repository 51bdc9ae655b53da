-- Mean fold measures per model, as numbers and as text, and each run's winner.
WITH means AS (
    SELECT run_name, modelo, count(*) AS n_folds, avg("precision") AS "precision",
        avg(recall) AS recall, avg(specificity) AS specificity, avg(f1) AS f1,
        avg(auc_roc) AS auc_roc, avg(auc_pr) AS auc_pr, avg(mcc) AS mcc, avg(threshold) AS threshold
    FROM {fold_metrics}
    GROUP BY run_name, modelo
)
SELECT *,
    round("precision" * 100, 2) || '%' AS precision_pct,
    round(recall * 100, 2) || '%' AS recall_pct,
    round(specificity * 100, 2) || '%' AS specificity_pct,
    round(f1 * 100, 2) || '%' AS f1_pct,
    round(auc_roc * 100, 2) || '%' AS auc_roc_pct,
    round(auc_pr * 100, 2) || '%' AS auc_pr_pct,
    row_number() OVER (PARTITION BY run_name ORDER BY auc_pr DESC NULLS LAST, modelo) = 1 AS is_best
FROM means
