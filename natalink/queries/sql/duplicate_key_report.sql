-- Missing, repeated and conflicting keys per file and year.
WITH cells AS (
    SELECT *,
        CASE kind WHEN 'string' THEN as_text(cell)
            WHEN 'bigint' THEN as_integer(cell)::VARCHAR
            ELSE replace(as_decimal(cell)::VARCHAR || ';', '-0.0;', '0.0;')
        END AS content
    FROM {every_cell} WHERE source_file <> 'REC83'
),
records AS (
    SELECT anio, source_file, row_no, list(content ORDER BY name) AS answers,
        list(content ORDER BY name) FILTER (in_key) AS record_key,
        bool_and(content IS NOT NULL) FILTER (in_key) AS has_key
    FROM cells GROUP BY ALL
),
per_key AS (
    SELECT anio, source_file, record_key, has_key, count(*) AS n,
        count(DISTINCT answers) AS versions
    FROM records GROUP BY ALL
)
SELECT anio, source_file, sum(n)::BIGINT AS n_records,
    coalesce(sum(n) FILTER (NOT has_key), 0)::BIGINT AS n_null_key,
    count(*) FILTER (has_key) AS n_keys,
    count(*) FILTER (has_key AND n > 1) AS n_repeated,
    count(*) FILTER (has_key AND versions > 1) AS n_conflicting
FROM per_key
GROUP BY ALL
