-- The linked births of each year, with every value in a column of its own.
WITH joined AS (
    SELECT b.*,
        w.idioma_materno AS idioma_madre, w.etnicidad_mujer AS etnicidad_madre,
        w.* EXCLUDE (
            row_no, anio, id_hogar, id_cuestionario_mujer, edad_mujer, area_residencia_mujer,
            nivel_educativo_mujer, religion_mujer, idioma_materno, etnicidad_mujer
        ),
        p.* EXCLUDE (
            row_no, anio, id_hogar, id_cuestionario_mujer, id_nacimiento,
            se_hizo_prueba_anemia_embarazo, dx_anemia_embarazo,
            recibio_tratamiento_hierro_embarazo, cumplio_tratamiento_hierro_embarazo
        ),
        c.* EXCLUDE (anio, id_hogar, id_cuestionario_mujer, id_nacimiento),
        a.* EXCLUDE (row_no, anio, id_hogar, id_cuestionario_mujer),
        v.* EXCLUDE (row_no, anio, id_hogar, id_cuestionario_mujer),
        g.* EXCLUDE (row_no, anio, id_hogar)
    FROM {births_with_family} b
    JOIN {module_women} w USING (anio, id_hogar, id_cuestionario_mujer)
    JOIN {module_prenatal} p USING (anio, id_hogar, id_cuestionario_mujer, id_nacimiento)
    JOIN {module_child_health} c USING (anio, id_hogar, id_cuestionario_mujer, id_nacimiento)
    JOIN {module_autonomy} a USING (anio, id_hogar, id_cuestionario_mujer)
    JOIN {module_violence} v USING (anio, id_hogar, id_cuestionario_mujer)
    JOIN {module_programs} g USING (anio, id_hogar)
),
decoded AS (
    SELECT * REPLACE (
        coalesce((SELECT label FROM codebook WHERE question = 'hv109' AND code = educacion_nino),
            educacion_nino::VARCHAR) AS educacion_nino,
        coalesce((SELECT label FROM codebook WHERE question = 'hv109' AND code = educacion_padre),
            educacion_padre::VARCHAR) AS educacion_padre,
        coalesce((SELECT label FROM codebook WHERE question = 'hv109' AND code = educacion_madre),
            educacion_madre::VARCHAR) AS educacion_madre,
        coalesce((SELECT label FROM codebook WHERE question = 'hv201' AND code = fuente_agua_beber),
            fuente_agua_beber::VARCHAR) AS fuente_agua_beber,
        coalesce((SELECT label FROM codebook WHERE question = 'hv205' AND code = tipo_servicio_higienico),
            tipo_servicio_higienico::VARCHAR) AS tipo_servicio_higienico,
        coalesce((SELECT label FROM codebook WHERE question = 'hv213' AND code = material_piso),
            material_piso::VARCHAR) AS material_piso,
        coalesce((SELECT label FROM codebook WHERE question = 'hv214' AND code = material_paredes),
            material_paredes::VARCHAR) AS material_paredes,
        coalesce((SELECT label FROM codebook WHERE question = 'hv215' AND code = material_techo),
            material_techo::VARCHAR) AS material_techo,
        coalesce((SELECT label FROM codebook WHERE question = 'hv226' AND code = combustible_cocina),
            combustible_cocina::VARCHAR) AS combustible_cocina,
        coalesce((SELECT label FROM codebook WHERE question = 's119' AND code = idioma_madre),
            idioma_madre::VARCHAR) AS idioma_madre,
        coalesce((SELECT label FROM codebook WHERE question = 's119d' AND code = etnicidad_madre),
            etnicidad_madre::VARCHAR) AS etnicidad_madre,
        coalesce((SELECT label FROM codebook WHERE question = 'm15' AND code = lugar_parto),
            lugar_parto::VARCHAR) AS lugar_parto
    )
    FROM joined
),
compared AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (
        birth_row, id_hogar, id_miembro_hogar, id_cuestionario_mujer, id_nacimiento, ubigeo
    ))) AS answers
    FROM decoded
)
SELECT * EXCLUDE (answers)
FROM compared
QUALIFY row_number() OVER (PARTITION BY answers ORDER BY birth_row, ubigeo NULLS LAST) = 1
