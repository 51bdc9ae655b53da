-- The logged scores that have an outcome and a probability.
SELECT *
FROM fold_scores
WHERE outcome IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
