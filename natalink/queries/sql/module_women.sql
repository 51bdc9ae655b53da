-- Women with their language and ethnicity.
SELECT w.*, l.* EXCLUDE (row_no, anio, id_cuestionario_mujer)
FROM {REC0111} w LEFT JOIN {REC91} l USING (anio, id_cuestionario_mujer)
