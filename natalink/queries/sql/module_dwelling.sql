-- The typed dwelling records.
SELECT * FROM {RECH23}
