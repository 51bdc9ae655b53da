-- The share of pairs in which the positive scores higher, a tie counting half.
SELECT run_name, modelo, fold, n_pos, n_neg,
    sum(pos * (n_neg - fp + neg / 2)) / nullif(n_pos * n_neg, 0) AS auc_roc
FROM {score_curve}
GROUP BY run_name, modelo, fold, n_pos, n_neg
