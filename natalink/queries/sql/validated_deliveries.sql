-- Every delivery record, typed, with its status.
SELECT r.row_no, r.anio, sent_at, r.* EXCLUDE (row_no, anio),
    left(id_cuestionario_mujer, 9) AS id_hogar,
    CASE WHEN id_cuestionario_mujer IS NULL OR id_nacimiento IS NULL THEN 'no_key'
        WHEN as_text(m14) IS NOT NULL AND controles_prenatales_num IS NULL
            OR as_text(m15) IS NOT NULL AND lugar_parto IS NULL
            OR as_text(m17) IS NOT NULL AND parto_fue_cesarea IS NULL
            OR as_text(m19) IS NOT NULL AND peso_bebe_nacimiento_gr IS NULL
            OR as_text(m45) IS NOT NULL AND consumio_suplemento_hierro_embarazo IS NULL
            OR as_text(m70) IS NOT NULL AND bebe_tuvo_control_medico_1er_mes IS NULL
            THEN 'unreadable'
        ELSE 'accepted'
    END AS status
FROM {REC41} r JOIN deliveries USING (row_no)
