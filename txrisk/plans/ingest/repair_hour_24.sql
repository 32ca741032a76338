WITH lines AS (
    SELECT * REPLACE (regexp_replace(line_text, ' 24:', ' 00:') AS line_text)
    FROM tx_file_lines
    WHERE regexp_full_match(split_part(line_text, ',', 2), '\d{4}-\d\d-\d\d 24:\d\d:\d\d')
)
SELECT * EXCLUDE (file_name, line_no, line_text)
FROM {{typed_lines}}
WHERE {{is_sound}}
