-- Provinces ranked by their low-weight rate.
WITH homes AS (FROM {RECH0} QUALIFY row_no = min(row_no) OVER (PARTITION BY anio, id_hogar)),
placed AS (
    SELECT left(ubigeo, -2) || '00' AS ubigeo_prov, bajo_peso,
        CASE WHEN factor_ponderacion_hogar > 0 THEN factor_ponderacion_hogar END AS weight
    FROM {low_weight_label} l
    JOIN homes h ON h.anio = l.anio AND h.id_hogar = left(l.id_cuestionario_mujer, 9)
    WHERE ubigeo IS NOT NULL
)
SELECT ubigeo_prov, count(*) AS n_births, sum(bajo_peso)::BIGINT AS n_low,
    sum(bajo_peso) / count(*) AS low_rate, sum(weight * bajo_peso) / sum(weight) AS weighted_rate,
    (SELECT max(pct_pobreza_total) FROM {province_list} p WHERE p.ubigeo_prov = placed.ubigeo_prov)
        AS pct_pobreza_total,
    rank() OVER (ORDER BY sum(bajo_peso) / count(*) DESC)::INT AS "position"
FROM placed
GROUP BY ubigeo_prov
