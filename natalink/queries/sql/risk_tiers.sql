-- Cases and true cases per model and risk tier.
SELECT run_name, modelo, risk_tier, count(*) AS n_rows, sum(outcome)::BIGINT AS n_pos,
    avg(outcome) AS observed_rate, avg(probability) AS mean_probability,
    sum(outcome) / nullif(sum(sum(outcome)) OVER (PARTITION BY run_name, modelo), 0)
        AS share_of_positives
FROM {tiered_scores}
WHERE outcome IN (0, 1)
GROUP BY run_name, modelo, risk_tier
