-- The four text answers of every household record, one per row.
SELECT row_no, anio, unnest(['acepta', 'zona', 'localidad', 'ubigeo']) AS column_name,
    unnest([as_text(acepta), as_text(zona), as_text(localidad), as_text(ubigeo)]) AS spelling
FROM households
