-- Births with the child's, head's and spouse's roster rows and the dwelling.
SELECT b.row_no AS birth_row, b.* EXCLUDE (row_no),
    c.edad_anios AS edad_nino, c.nivel_educativo AS educacion_nino,
    h.edad_anios AS edad_padre, h.nivel_educativo AS educacion_padre,
    h.ubigeo, h.latitud, h.longitud, h.altitud_metros,
    s.edad_anios AS edad_madre, s.nivel_educativo AS educacion_madre,
    d.* EXCLUDE (row_no, anio, id_hogar, edad_jefe_hogar)
FROM {module_births} b
LEFT JOIN {module_members} c USING (anio, id_hogar, id_miembro_hogar)
LEFT JOIN (FROM {module_members} WHERE parentesco_jefe_hogar = 1) h USING (anio, id_hogar)
LEFT JOIN (FROM {module_members} WHERE parentesco_jefe_hogar = 2) s USING (anio, id_hogar)
LEFT JOIN {module_dwelling} d USING (anio, id_hogar)
