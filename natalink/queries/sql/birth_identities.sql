-- The ids of every record of the birth roster.
SELECT row_no AS birth_row, anio, left(id_cuestionario_mujer, 9) AS id_hogar, id_miembro_hogar,
    id_cuestionario_mujer, id_nacimiento
FROM {REC21}
