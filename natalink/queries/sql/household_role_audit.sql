-- Households without exactly one head, or with several spouses.
SELECT anio, id_hogar, count(*) AS n_members,
    count(*) FILTER (parentesco_jefe_hogar = 1) AS n_heads,
    count(*) FILTER (parentesco_jefe_hogar = 2) AS n_spouses,
    (SELECT count(*) FROM {birth_identities} b WHERE b.anio = m.anio AND b.id_hogar = m.id_hogar)
        AS n_births
FROM {RECH1} m
WHERE id_hogar IS NOT NULL
GROUP BY anio, id_hogar
HAVING n_heads <> 1 OR n_spouses > 1
