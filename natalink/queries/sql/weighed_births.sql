-- The master rows that have a weight, with their label.
SELECT *, (peso_bebe_nacimiento_gr < CASE sexo_bebe WHEN 1 THEN 2500 ELSE 2400 END)::INT AS low
FROM {master_columns}
WHERE peso_bebe_nacimiento_gr IS NOT NULL
