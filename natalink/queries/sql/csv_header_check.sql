-- Each distinct header with its lines, the columns it lacks and its status.
SELECT anio, source_file, header, count(*) AS n_lines, missing_columns,
    CASE WHEN wanted IS NULL THEN 'unknown_file'
        WHEN names IS NULL THEN 'malformed'
        WHEN len(missing_columns) = 0 THEN 'complete'
        WHEN lenient THEN 'partial'
        ELSE 'rejected'
    END AS status
FROM {judged_lines}
GROUP BY ALL
