-- Rows and households per year and module.
WITH stored AS (
    SELECT 'members' AS module_name, anio, id_hogar FROM {module_members}
    UNION ALL SELECT 'dwelling', anio, id_hogar FROM {module_dwelling}
    UNION ALL SELECT 'women', anio, id_hogar FROM {module_women}
    UNION ALL SELECT 'births', anio, id_hogar FROM {module_births}
    UNION ALL SELECT 'prenatal', anio, id_hogar FROM {module_prenatal}
    UNION ALL SELECT 'child_health', anio, id_hogar FROM {module_child_health}
    UNION ALL SELECT 'autonomy', anio, id_hogar FROM {module_autonomy}
    UNION ALL SELECT 'hiv_calendar', anio, id_hogar FROM {module_hiv_calendar}
    UNION ALL SELECT 'violence', anio, id_hogar FROM {module_violence}
    UNION ALL SELECT 'anthropometry', anio, id_hogar FROM {module_anthropometry}
    UNION ALL SELECT 'discipline', anio, id_hogar FROM {module_discipline}
    UNION ALL SELECT 'health', anio, id_hogar FROM {module_health}
    UNION ALL SELECT 'programs', anio, id_hogar FROM {module_programs}
),
years AS (
    SELECT anio FROM households
    UNION SELECT anio FROM members
    UNION SELECT anio FROM dwellings
    UNION SELECT anio FROM women
    UNION SELECT anio FROM survey_lines
    UNION SELECT anio FROM births
    UNION SELECT anio FROM deliveries
    UNION SELECT anio FROM child_records
    UNION SELECT anio FROM mother_measures
),
wanted AS (
    SELECT anio, unnest([
        'members', 'dwelling', 'women', 'births', 'prenatal', 'child_health', 'autonomy',
        'hiv_calendar', 'violence', 'anthropometry', 'discipline', 'health', 'programs'
    ]) AS module_name
    FROM years
)
SELECT anio, module_name, count(stored.anio) AS n_rows, count(DISTINCT id_hogar) AS n_households
FROM wanted LEFT JOIN stored USING (anio, module_name)
GROUP BY ALL
