-- Dwellings whose gaps hold their column's fill value.
WITH fills AS (
    SELECT map(list(column_name), list(fill_value)) AS fill
    FROM {column_profile} WHERE source_file = 'RECH23'
)
SELECT row_no, anio, id_hogar,
    coalesce(fuente_agua_beber, fill['fuente_agua_beber']) AS fuente_agua_beber,
    coalesce(tipo_servicio_higienico, fill['tipo_servicio_higienico']) AS tipo_servicio_higienico,
    coalesce(tiene_electricidad, fill['tiene_electricidad']) AS tiene_electricidad,
    coalesce(tiene_tv, fill['tiene_tv']) AS tiene_tv,
    coalesce(tiene_refrigeradora, fill['tiene_refrigeradora']) AS tiene_refrigeradora,
    coalesce(material_piso, fill['material_piso']) AS material_piso,
    coalesce(material_paredes, fill['material_paredes']) AS material_paredes,
    coalesce(material_techo, fill['material_techo']) AS material_techo,
    coalesce(num_habitaciones_dormir, fill['num_habitaciones_dormir']) AS num_habitaciones_dormir,
    coalesce(edad_jefe_hogar, fill['edad_jefe_hogar']) AS edad_jefe_hogar,
    coalesce(combustible_cocina, fill['combustible_cocina']) AS combustible_cocina,
    coalesce(tiene_terreno_agricola, fill['tiene_terreno_agricola']) AS tiene_terreno_agricola,
    coalesce(tiene_ganado, fill['tiene_ganado']) AS tiene_ganado,
    coalesce(quintil_riqueza, fill['quintil_riqueza']) AS quintil_riqueza,
    coalesce(puntaje_riqueza, fill['puntaje_riqueza']) AS puntaje_riqueza
FROM (SELECT *, (SELECT fill FROM fills) AS fill FROM {RECH23})
