-- The low-weight rate and its lift at each level of five factors.
WITH levels AS (
    SELECT low,
        unnest([
            'controles_prenatales_num', 'tiene_carnet_salud', 'consumio_suplemento_hierro_embarazo',
            'macroregion_inei', 'deseo_mas_hijos'
        ]) AS factor,
        unnest([
            controles_prenatales_num::VARCHAR, tiene_carnet_salud::VARCHAR,
            consumio_suplemento_hierro_embarazo::VARCHAR, macroregion_inei, deseo_mas_hijos::VARCHAR
        ]) AS category
    FROM {weighed_births}
)
SELECT factor, category, count(*) AS n_births, sum(low)::BIGINT AS n_low, avg(low) AS low_rate,
    avg(low) / (SELECT nullif(avg(low), 0) FROM {weighed_births}) AS lift
FROM levels
GROUP BY factor, category
