-- Fills and category codes, fitted on all years and on each year alone.
WITH scoped AS (SELECT *, unnest(['all years', anio]) AS fitted_on FROM {household_texts}),
spellings AS (
    SELECT fitted_on, column_name, spelling, count(spelling) AS n FROM scoped GROUP BY ALL
),
fills AS (
    SELECT fitted_on, column_name, coalesce(first(spelling ORDER BY n DESC, spelling), '0') AS fill
    FROM spellings GROUP BY ALL
),
categories AS (
    SELECT fitted_on, column_name, fill, lower(coalesce(spelling, fill)) AS category,
        count(*) AS n_records, min(row_no) AS first_row
    FROM scoped JOIN fills USING (fitted_on, column_name)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN bool_and(category IN ('si', 'sí', '1', 'no', '0')) OVER own THEN 'yes_no'
        WHEN count(*) OVER own = 2 THEN 'two_level'
        ELSE 'ordinal'
    END AS rule,
    CASE rule WHEN 'yes_no' THEN (category IN ('si', 'sí', '1'))::INT
        WHEN 'two_level' THEN rank() OVER (own ORDER BY first_row) - 1
        ELSE rank() OVER (own ORDER BY category) - 1
    END::INT AS code
FROM categories
WINDOW own AS (PARTITION BY fitted_on, column_name)
