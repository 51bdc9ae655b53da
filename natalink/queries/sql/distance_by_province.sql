-- Mean, quantiles and maximum of the distance to the capital.
SELECT ubigeo_prov, count(*) AS n_records, count(km) AS n_located, avg(km) AS mean_km,
    quantile_cont(km, 0.5) AS median_km, quantile_cont(km, 0.9) AS p90_km, max(km) AS max_km
FROM (SELECT ubigeo_prov, distance_km_capital_province AS km FROM {capital_distance})
GROUP BY ALL
