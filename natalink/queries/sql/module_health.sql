-- Members with an adult or a child health questionnaire.
SELECT *
FROM (SELECT * EXCLUDE (row_no) FROM {CSALUD01})
FULL JOIN (SELECT * EXCLUDE (row_no) FROM {CSALUD08}) USING (anio, id_hogar, id_miembro_hogar)
