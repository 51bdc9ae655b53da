-- Seven measures at each fold's best-F1 threshold.
WITH best AS (
    SELECT *, n_pos - tp AS fn, n_neg - fp AS tn
    FROM {score_curve} JOIN {select_threshold} USING (run_name, modelo, fold, threshold)
    WHERE metric = 'f1'
)
SELECT run_name, modelo, fold, threshold, tp, fp, fn, tn,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    tn / greatest(tn + fp, 1) AS specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    auc_roc, auc_pr,
    (tp * tn - fp * fn) / greatest(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 1)
        AS mcc
FROM best
JOIN {roc_area} USING (run_name, modelo, fold)
JOIN {average_precision} USING (run_name, modelo, fold)
