-- Births of any child file, with the mother's measures.
SELECT *, left(id_cuestionario_mujer, 9) AS id_hogar
FROM (SELECT * EXCLUDE (row_no) FROM {REC43})
FULL JOIN (SELECT * EXCLUDE (row_no) FROM {REC95})
    USING (anio, id_cuestionario_mujer, id_nacimiento)
FULL JOIN (SELECT * EXCLUDE (row_no) FROM {DIT}) USING (anio, id_cuestionario_mujer, id_nacimiento)
LEFT JOIN (SELECT * EXCLUDE (row_no) FROM {REC42}) USING (anio, id_cuestionario_mujer)
