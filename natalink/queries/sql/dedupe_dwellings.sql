-- The first dwelling of the latest year for each set of answers.
WITH compared AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_no, anio, id_hogar))) AS answers FROM {RECH23}
)
SELECT * EXCLUDE (answers), count(*) OVER (PARTITION BY answers) AS n_copies
FROM compared
QUALIFY row_number() OVER (PARTITION BY answers ORDER BY anio DESC, row_no) = 1
