-- Births with their mother's history.
SELECT b.*, h.* EXCLUDE (row_no, anio, id_cuestionario_mujer),
    left(b.id_cuestionario_mujer, 9) AS id_hogar
FROM {REC21} b LEFT JOIN {RE223132} h USING (anio, id_cuestionario_mujer)
