WITH lines AS (SELECT * FROM tx_file_lines)
SELECT * EXCLUDE (line_id, file_name, line_no, line_text) FROM {{typed_lines}}
