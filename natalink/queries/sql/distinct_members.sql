-- The distinct roster records.
SELECT DISTINCT * EXCLUDE (row_no) FROM {RECH1}
