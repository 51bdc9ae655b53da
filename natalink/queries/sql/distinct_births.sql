-- The linked births without duplicates across years.
WITH compared AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (
        birth_row, id_hogar, id_miembro_hogar, id_cuestionario_mujer, id_nacimiento, ubigeo,
        anio, latitud, longitud
    ))) AS answers
    FROM {linked_columns}
)
SELECT * EXCLUDE (answers)
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY answers
    ORDER BY anio DESC, birth_row, ubigeo NULLS LAST, latitud NULLS LAST, longitud NULLS LAST
) = 1
