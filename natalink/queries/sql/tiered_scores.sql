-- The logged probabilities with their risk tier.
SELECT *,
    CASE WHEN probability < 0.5 THEN 'low' WHEN probability <= 0.75 THEN 'medium' ELSE 'high' END
        AS risk_tier
FROM fold_scores
WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1
