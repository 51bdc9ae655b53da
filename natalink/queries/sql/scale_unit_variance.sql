-- The mothers' measures, each divided by its population standard deviation.
SELECT row_no, anio,
    COLUMNS('^(madre|dieta)_.*')
        / coalesce(nullif(stddev_pop(COLUMNS('^(madre|dieta)_.*')) OVER (), 0), 1)
        AS '\0'
FROM {REC42}
