-- Each household's province and its distance to the capital, by the haversine rule.
SELECT row_no, anio, id_hogar, ubigeo_prov, macroregion_inei,
    CASE WHEN abs(latitud) <= 90 AND abs(latitude) <= 90 AND longitud - longitude IS NOT NULL
        THEN 2 * 6371.009 * asin(least(1, sqrt(
            sin(radians(latitude - latitud) / 2) ^ 2
            + cos(radians(latitud)) * cos(radians(latitude))
                * sin(radians(longitude - longitud) / 2) ^ 2
        )))
    END AS distance_km_capital_province
FROM {RECH0} JOIN {province_list} ON ubigeo_prov = left(ubigeo, -2) || '00'
