-- Deliveries with their pregnancy's care and complications.
SELECT d.*, c.* EXCLUDE (row_no, anio, id_cuestionario_mujer, id_nacimiento),
    left(d.id_cuestionario_mujer, 9) AS id_hogar
FROM {REC41} d LEFT JOIN {REC94} c USING (anio, id_cuestionario_mujer, id_nacimiento)
