-- Every birth with HIV knowledge, child measures, child health and discipline.
SELECT DISTINCT b.*,
    k.* EXCLUDE (row_no, anio, id_cuestionario_mujer),
    m.* EXCLUDE (row_no, anio, id_hogar, id_miembro_hogar),
    h.* EXCLUDE (row_no, anio, id_hogar, id_miembro_hogar),
    d.* EXCLUDE (row_no, anio, id_hogar, id_cuestionario_mujer, id_nacimiento)
FROM {birth_identities} b
LEFT JOIN {RE758081} k USING (anio, id_cuestionario_mujer)
LEFT JOIN {RECH6} m USING (anio, id_hogar, id_miembro_hogar)
LEFT JOIN {CSALUD08} h USING (anio, id_hogar, id_miembro_hogar)
LEFT JOIN {module_discipline} d USING (anio, id_cuestionario_mujer, id_nacimiento)
