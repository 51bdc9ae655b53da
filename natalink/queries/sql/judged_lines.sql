-- Every unsplit line with its fields, its header's names, and what is wrong with either.
WITH headers AS (
    SELECT *, regexp_replace(header, '^\x{00feff}', '') AS bare,
        CASE WHEN source_file = 'REC91' THEN replace(bare, ' ', '_') ELSE bare END AS respelled
    FROM survey_lines
),
split AS (
    SELECT *, csv_fields(respelled) AS names, csv_fields(line) AS fields
    FROM headers LEFT JOIN {line_files} USING (source_file)
),
compared AS (
    SELECT *,
        CASE WHEN names IS NOT NULL
            THEN list_sort([name FOR name IN wanted IF NOT list_contains(names, name)])
        END AS missing_columns
    FROM split
)
SELECT *,
    CASE WHEN wanted IS NULL THEN 'unknown_file'
        WHEN names IS NULL THEN 'bad_header'
        WHEN NOT lenient AND len(missing_columns) > 0 THEN 'missing_column'
        WHEN is_blank(line) THEN 'empty'
        WHEN fields IS NULL THEN 'malformed'
        WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) > len(names) THEN 'long'
    END AS reason,
    coalesce(reason NOT IN ('short', 'long'), false) AS rejected
FROM compared
