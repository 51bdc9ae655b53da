-- All households, filled and encoded by the rules of 2023.
WITH vocabulary AS (FROM {household_vocabularies} WHERE fitted_on = '2023'),
fill_codes AS (
    SELECT column_name, fill, code AS fill_code FROM vocabulary WHERE category = lower(fill)
),
encoded AS (
    SELECT row_no, map(list(t.column_name), list(coalesce(code, fill_code))) AS codes,
        count(*) FILTER (code IS NULL)::INT AS n_unseen
    FROM {household_texts} t
    JOIN fill_codes f USING (column_name)
    LEFT JOIN vocabulary v
        ON v.column_name = t.column_name AND category = lower(coalesce(spelling, f.fill))
    GROUP BY row_no
),
numbers AS (
    SELECT unnest(['altitud_metros', 'area_residencia']) AS name,
        unnest([altitud_metros, area_residencia])::DOUBLE AS x
    FROM {RECH0} WHERE anio = '2023'
),
fills AS (
    SELECT name,
        CASE WHEN count(DISTINCT x) <= 9 THEN first(x ORDER BY n DESC, x) ELSE median(x) END AS fill
    FROM (SELECT *, count(x) OVER (PARTITION BY name, x) AS n FROM numbers)
    GROUP BY name
)
SELECT row_no, anio, codes['acepta'] AS acepta, codes['zona'] AS zona,
    codes['localidad'] AS localidad, codes['ubigeo'] AS ubigeo,
    coalesce(altitud_metros, (SELECT fill FROM fills WHERE name = 'altitud_metros'), 0)
        AS altitud_metros,
    coalesce(area_residencia, (SELECT fill FROM fills WHERE name = 'area_residencia'), 0)
        AS area_residencia,
    n_unseen
FROM {RECH0} JOIN encoded USING (row_no)
