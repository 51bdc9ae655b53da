-- Answers on violence, with a flag for any sibling record.
SELECT *, left(id_cuestionario_mujer, 9) AS id_hogar,
    EXISTS (
        FROM {REC83} s WHERE s.anio = v.anio AND s.id_cuestionario_mujer = v.id_cuestionario_mujer
    )::INT AS reporto_mortalidad_hermanas
FROM {REC84DV} v
