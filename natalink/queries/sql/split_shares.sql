-- The mix of years and labels that the quotas of a 70/30 split give.
WITH strata AS (
    SELECT anio, bajo_peso, count(*) AS size, sum(count(*)) OVER () AS total,
        (3 * total + 9) // 10 AS seats
    FROM {low_weight_label} GROUP BY anio, bajo_peso
),
quotas AS (
    SELECT *, seats * size // total + (
        row_number() OVER (ORDER BY seats * size % total DESC, anio, bajo_peso)
        <= seats - sum(seats * size // total) OVER ()
    )::INT AS quota
    FROM strata
),
parts AS (
    SELECT anio, bajo_peso, unnest(['test', 'train']) AS split, unnest([quota, size - quota]) AS n
    FROM quotas
),
cells AS (
    SELECT split, n, unnest(['anio', 'bajo_peso']) AS variable,
        unnest([anio, bajo_peso::VARCHAR]) AS category
    FROM parts WHERE n > 0
)
SELECT split, variable, category, sum(n)::BIGINT AS n_rows,
    sum(n) / sum(sum(n)) OVER (PARTITION BY split, variable) AS share
FROM cells
GROUP BY split, variable, category
