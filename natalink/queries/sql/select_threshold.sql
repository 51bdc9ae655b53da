-- The best threshold for each of three metrics, and the rows it flags.
WITH best AS (
    SELECT run_name, modelo, fold, unnest(['f1', 'recall', 'precision']) AS metric, unnest([
        first(threshold ORDER BY f1 DESC, threshold),
        first(threshold ORDER BY recall DESC, threshold),
        coalesce(min(threshold) FILTER ("precision" = 1), 0.5)
    ]) AS chosen
    FROM {pr_curve}
    GROUP BY run_name, modelo, fold
)
SELECT run_name, modelo, fold, metric, chosen AS threshold,
    count(*) FILTER (probability >= chosen) AS n_flagged
FROM best JOIN {usable_scores} USING (run_name, modelo, fold)
GROUP BY ALL
