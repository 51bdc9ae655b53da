-- Discipline answers, with two options as flags.
SELECT * REPLACE (
        coalesce(disciplina_madre_explica_conducta LIKE '%K%', false)::INT
            AS disciplina_madre_explica_conducta,
        coalesce(disciplina_padre_castigo_fisico LIKE '%E%', false)::INT
            AS disciplina_padre_castigo_fisico
    ),
    left(id_cuestionario_mujer, 9) AS id_hogar
FROM {DISCIPLINE}
