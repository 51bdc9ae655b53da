-- The class sizes and the weights that follow from them.
SELECT count(*) FILTER (bajo_peso = 1) AS n_pos, count(*) FILTER (bajo_peso = 0) AS n_neg,
    n_neg / greatest(n_pos, 1) AS ratio, sqrt(ratio) AS sqrt_weight,
    count(*) / nullif(2 * n_pos, 0) AS balanced_pos, count(*) / nullif(2 * n_neg, 0) AS balanced_neg
FROM {low_weight_label}
