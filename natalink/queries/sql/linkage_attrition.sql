-- Rows and births per year after each stage.
WITH names AS (
    SELECT DISTINCT anio, [
        'births', 'child', 'head', 'spouse', 'dwelling', 'women', 'prenatal', 'child_health',
        'autonomy', 'violence', 'programs', 'dedupe_year', 'dedupe_all', 'province'
    ] AS stages
    FROM births
),
wanted AS (
    SELECT anio, generate_subscripts(stages, 1)::INT AS stage_no, unnest(stages) AS stage FROM names
)
SELECT anio, stage_no, stage, count(birth_row) AS n_rows, count(DISTINCT birth_row) AS n_births
FROM wanted LEFT JOIN {rows_by_stage} USING (anio, stage_no)
GROUP BY ALL
