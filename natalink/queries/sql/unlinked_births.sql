-- Births that miss the master table, with the stage after their last one.
WITH lost AS (SELECT birth_row, max(stage_no) + 1 AS stage_no FROM {rows_by_stage} GROUP BY ALL)
SELECT birth_row, anio, id_cuestionario_mujer, id_nacimiento, stage
FROM lost JOIN {REC21} ON row_no = birth_row JOIN {linkage_attrition} USING (anio, stage_no)
