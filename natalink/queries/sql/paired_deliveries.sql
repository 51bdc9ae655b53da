-- Every pair of a birth record and a delivery record of one birth, labelled.
SELECT b.row_no AS birth_row, d.row_no AS delivery_row, anio, id_cuestionario_mujer, id_nacimiento,
    sexo_bebe, peso_bebe_nacimiento_gr,
    (peso_bebe_nacimiento_gr < CASE sexo_bebe WHEN 1 THEN 2500 ELSE 2400 END)::INT AS bajo_peso
FROM {REC21} b JOIN {REC41} d USING (anio, id_cuestionario_mujer, id_nacimiento)
