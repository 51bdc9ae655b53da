-- HIV knowledge per calendar row; a year without the former keeps the latter.
SELECT k.*, left(k.id_cuestionario_mujer, 9) AS id_hogar,
    c.calendario_num_columna, c.calendario_data_string
FROM {RE758081} k LEFT JOIN {REC82} c USING (anio, id_cuestionario_mujer)
UNION ALL BY NAME
SELECT *, left(id_cuestionario_mujer, 9) AS id_hogar
FROM {REC82} WHERE anio NOT IN (SELECT anio FROM {RE758081})
