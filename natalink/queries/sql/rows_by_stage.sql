-- The year and birth of every row after each stage of the linkage.
WITH
s1 AS (SELECT * FROM {module_births}),
s2 AS (
    SELECT s1.* FROM s1
    LEFT JOIN {module_members} USING (anio, id_hogar, id_miembro_hogar)
),
s3 AS (
    SELECT s2.* FROM s2
    LEFT JOIN (FROM {module_members} WHERE parentesco_jefe_hogar = 1) USING (anio, id_hogar)
),
s4 AS (
    SELECT s3.* FROM s3
    LEFT JOIN (FROM {module_members} WHERE parentesco_jefe_hogar = 2) USING (anio, id_hogar)
),
s5 AS (
    SELECT s4.* FROM s4
    LEFT JOIN {module_dwelling} USING (anio, id_hogar)
),
s6 AS (
    SELECT s5.* FROM s5
    JOIN {module_women} USING (anio, id_hogar, id_cuestionario_mujer)
),
s7 AS (
    SELECT s6.* FROM s6
    JOIN {module_prenatal} USING (anio, id_hogar, id_cuestionario_mujer, id_nacimiento)
),
s8 AS (
    SELECT s7.* FROM s7
    JOIN {module_child_health} USING (anio, id_hogar, id_cuestionario_mujer, id_nacimiento)
),
s9 AS (
    SELECT s8.* FROM s8
    JOIN {module_autonomy} USING (anio, id_hogar, id_cuestionario_mujer)
),
s10 AS (
    SELECT s9.* FROM s9
    JOIN {module_violence} USING (anio, id_hogar, id_cuestionario_mujer)
),
s11 AS (
    SELECT s10.* FROM s10
    JOIN {module_programs} USING (anio, id_hogar)
)
SELECT 1 AS stage_no, anio, row_no AS birth_row FROM s1
UNION ALL SELECT 2, anio, row_no FROM s2
UNION ALL SELECT 3, anio, row_no FROM s3
UNION ALL SELECT 4, anio, row_no FROM s4
UNION ALL SELECT 5, anio, row_no FROM s5
UNION ALL SELECT 6, anio, row_no FROM s6
UNION ALL SELECT 7, anio, row_no FROM s7
UNION ALL SELECT 8, anio, row_no FROM s8
UNION ALL SELECT 9, anio, row_no FROM s9
UNION ALL SELECT 10, anio, row_no FROM s10
UNION ALL SELECT 11, anio, row_no FROM s11
UNION ALL SELECT 12, anio, birth_row FROM {linked_columns}
UNION ALL SELECT 13, anio, birth_row FROM {distinct_births}
UNION ALL SELECT 14, anio, birth_row FROM {master_columns}
