-- The latest version of each birth's delivery record.
SELECT * EXCLUDE (status)
FROM {validated_deliveries}
WHERE status <> 'no_key'
QUALIFY row_number() OVER (
    PARTITION BY anio, id_cuestionario_mujer, id_nacimiento
    ORDER BY sent_at DESC NULLS LAST, row_no DESC
) = 1
