-- Class counts at and above each distinct score.
SELECT DISTINCT run_name, modelo, fold, probability AS threshold,
    sum(outcome) OVER same::BIGINT AS pos, sum(1 - outcome) OVER same::BIGINT AS neg,
    sum(outcome) OVER above::BIGINT AS tp, sum(1 - outcome) OVER above::BIGINT AS fp,
    sum(outcome) OVER whole::BIGINT AS n_pos, sum(1 - outcome) OVER whole::BIGINT AS n_neg
FROM {usable_scores}
WINDOW whole AS (PARTITION BY run_name, modelo, fold),
    above AS (PARTITION BY run_name, modelo, fold ORDER BY probability DESC),
    same AS (PARTITION BY run_name, modelo, fold, probability)
