-- The labelled births with their seven coordinates.
WITH mothers AS (
    FROM {REC42} QUALIFY row_no = min(row_no) OVER (PARTITION BY anio, id_cuestionario_mujer)
)
SELECT l.row_no, bajo_peso, [
    controles_prenatales_num, consumio_suplemento_hierro_embarazo, madre_peso_kg, madre_talla_cm,
    madre_imc, madre_hemoglobina_ajustada, madre_nivel_anemia
] AS coordinates
FROM {low_weight_label} l
JOIN {REC41} USING (row_no, anio, id_cuestionario_mujer)
JOIN mothers USING (anio, id_cuestionario_mujer)
WHERE list_count(coordinates) = 7
