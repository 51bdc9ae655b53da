-- The lines that cannot be loaded or do not fit their header.
SELECT row_no, anio, source_file, line, reason, rejected
FROM {judged_lines}
WHERE reason IS NOT NULL
