-- Every weighed delivery, labelled by the cutoff for the child's sex.
WITH first_records AS (
    FROM {REC21}
    QUALIFY row_no = min(row_no) OVER (PARTITION BY anio, id_cuestionario_mujer, id_nacimiento)
)
SELECT d.row_no, anio, id_cuestionario_mujer, id_nacimiento, sexo_bebe, peso_bebe_nacimiento_gr,
    (peso_bebe_nacimiento_gr < CASE sexo_bebe WHEN 1 THEN 2500 ELSE 2400 END)::INT AS bajo_peso,
    anio || '_' || bajo_peso AS estrato
FROM {REC41} d LEFT JOIN first_records USING (anio, id_cuestionario_mujer, id_nacimiento)
WHERE peso_bebe_nacimiento_gr IS NOT NULL
