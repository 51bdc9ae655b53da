-- The low-weight rate and mean distance per year and macro-region.
SELECT anio, macroregion_inei, count(*) AS n_births, sum(low)::BIGINT AS n_low,
    avg(low) AS low_rate,
    avg(distance_km_capital_province) AS mean_distance_km
FROM {weighed_births}
GROUP BY ALL
