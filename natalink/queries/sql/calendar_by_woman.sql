-- Each woman's first record of every calendar column, as two lists.
WITH entries AS (
    FROM {REC82}
    WHERE id_cuestionario_mujer IS NOT NULL AND calendario_num_columna IS NOT NULL
    QUALIFY row_no = min(row_no)
        OVER (PARTITION BY anio, id_cuestionario_mujer, calendario_num_columna)
)
SELECT anio, id_cuestionario_mujer, left(id_cuestionario_mujer, 9) AS id_hogar,
    list(calendario_num_columna ORDER BY calendario_num_columna) AS column_numbers,
    list(calendario_data_string ORDER BY calendario_num_columna) AS calendars
FROM entries
GROUP BY ALL
