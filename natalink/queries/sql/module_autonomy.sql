-- The typed answers on union, work and decisions.
SELECT *, left(id_cuestionario_mujer, 9) AS id_hogar FROM {RE516171}
