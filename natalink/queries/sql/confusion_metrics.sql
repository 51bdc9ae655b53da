-- Counts and rates at a threshold of 0.5.
SELECT run_name, modelo, fold,
    count(*) FILTER (probability >= 0.5 AND outcome = 1) AS tp,
    count(*) FILTER (probability >= 0.5 AND outcome = 0) AS fp,
    count(*) FILTER (probability < 0.5 AND outcome = 1) AS fn,
    count(*) FILTER (probability < 0.5 AND outcome = 0) AS tn,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    tn / greatest(tn + fp, 1) AS specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp * tn - fp * fn) / greatest(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 1)
        AS mcc
FROM {usable_scores}
GROUP BY run_name, modelo, fold
