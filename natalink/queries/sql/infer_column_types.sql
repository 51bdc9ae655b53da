-- How the cells of each column read, and the type that holds them all.
WITH counts AS (
    SELECT anio, source_file, raw_name AS column_name, kind,
        count(*) - count(as_text(cell)) AS n_missing,
        count(as_integer(cell)) AS n_integer,
        count(as_decimal(cell)) - count(as_integer(cell)) AS n_decimal,
        count(as_text(cell)) - count(as_decimal(cell)) AS n_text
    FROM {every_cell}
    GROUP BY ALL
)
SELECT * EXCLUDE (kind),
    CASE WHEN kind = 'string' OR n_text > 0 THEN 'string'
        WHEN n_decimal > 0 OR n_integer = 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM counts
