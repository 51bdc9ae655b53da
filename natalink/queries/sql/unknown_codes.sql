-- Codes without a label, and their share of the year's answers.
WITH counts AS (
    SELECT anio, raw_name AS question, as_integer(cell) AS code, count(*) AS n_records
    FROM {every_cell}
    WHERE raw_name IN (
        'hv109', 'hv201', 'hv205', 'hv213', 'hv214', 'hv215', 'hv226', 's119', 's119d', 'm15'
    ) AND code IS NOT NULL
    GROUP BY ALL
)
FROM (SELECT *, n_records / sum(n_records) OVER (PARTITION BY anio, question) AS share FROM counts)
ANTI JOIN codebook USING (question, code)
