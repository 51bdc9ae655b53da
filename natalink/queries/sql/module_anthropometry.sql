-- Members measured as a woman, as a child or both.
SELECT *
FROM (SELECT * EXCLUDE (row_no) FROM {RECH5})
FULL JOIN (SELECT * EXCLUDE (row_no) FROM {RECH6}) USING (anio, id_hogar, id_miembro_hogar)
