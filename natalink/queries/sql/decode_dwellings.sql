-- Dwelling answers by their label, or as cleaned text without one.
SELECT row_no, anio, as_text(hhid) AS id_hogar,
    coalesce((SELECT label FROM codebook WHERE question = 'hv201' AND code = as_integer(hv201)),
        as_text(hv201)) AS fuente_agua_beber,
    coalesce((SELECT label FROM codebook WHERE question = 'hv205' AND code = as_integer(hv205)),
        as_text(hv205)) AS tipo_servicio_higienico,
    coalesce((SELECT label FROM codebook WHERE question = 'hv213' AND code = as_integer(hv213)),
        as_text(hv213)) AS material_piso,
    coalesce((SELECT label FROM codebook WHERE question = 'hv214' AND code = as_integer(hv214)),
        as_text(hv214)) AS material_paredes,
    coalesce((SELECT label FROM codebook WHERE question = 'hv215' AND code = as_integer(hv215)),
        as_text(hv215)) AS material_techo,
    coalesce((SELECT label FROM codebook WHERE question = 'hv226' AND code = as_integer(hv226)),
        as_text(hv226)) AS combustible_cocina
FROM dwellings
