-- Each record's cells, read as the type that their column has in that year.
SELECT source_file, row_no, anio,
    coalesce(list(as_integer(cell) ORDER BY raw_name) FILTER (inferred_type = 'bigint'), [])
        AS integer_values,
    coalesce(list(as_decimal(cell) ORDER BY raw_name) FILTER (inferred_type = 'double'), [])
        AS decimal_values,
    coalesce(list(as_text(cell) ORDER BY raw_name) FILTER (inferred_type = 'string'), [])
        AS text_values
FROM {every_cell}
JOIN (SELECT *, column_name AS raw_name FROM {infer_column_types})
    USING (anio, source_file, raw_name)
GROUP BY ALL
