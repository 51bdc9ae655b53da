-- The master table, with every value in a column of its own.
SELECT b.*, p.* EXCLUDE (ubigeo_prov),
    CASE WHEN abs(latitud) <= 90 AND abs(latitude) <= 90 AND longitud - longitude IS NOT NULL
        THEN 2 * 6371.009 * asin(least(1, sqrt(
            sin(radians(latitude - latitud) / 2) ^ 2
            + cos(radians(latitud)) * cos(radians(latitude))
                * sin(radians(longitude - longitud) / 2) ^ 2
        )))
    END AS distance_km_capital_province
FROM {distinct_births} b
JOIN {province_list} p ON p.ubigeo_prov = left(b.ubigeo, -2) || '00'
