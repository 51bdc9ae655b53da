-- Counts, mode, median and fill value of every numeric column.
WITH numbers AS (
    SELECT source_file, name AS column_name,
        CASE kind WHEN 'bigint' THEN as_integer(cell)::DOUBLE ELSE as_decimal(cell) END AS x
    FROM {every_cell}
    WHERE NOT from_lines AND kind <> 'string' AND name <> 'id_nacimiento'
),
counted AS (SELECT *, count(x) OVER (PARTITION BY source_file, column_name, x) AS n FROM numbers)
SELECT source_file, column_name, count(*) AS n_records, count(*) - count(x) AS n_null,
    count(DISTINCT x) AS n_distinct, first(x ORDER BY n DESC, x) AS mode_value,
    median(x) AS median_value,
    coalesce(CASE WHEN n_distinct <= 9 THEN mode_value ELSE median_value END, 0) AS fill_value
FROM counted
GROUP BY source_file, column_name
