-- Precision, recall and F1 at each distinct score.
SELECT run_name, modelo, fold, threshold, tp, fp, tp / (tp + fp) AS "precision",
    tp / greatest(n_pos, 1) AS recall, 2 * tp / (tp + fp + n_pos) AS f1
FROM {score_curve}
