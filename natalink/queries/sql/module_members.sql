-- Members with their household's location and their insurance.
SELECT m.*, h.* EXCLUDE (row_no, anio, id_hogar), i.seguro_essalud, i.seguro_sis
FROM {RECH1} m
LEFT JOIN {RECH0} h USING (anio, id_hogar)
LEFT JOIN {RECH4} i USING (anio, id_hogar, id_miembro_hogar)
