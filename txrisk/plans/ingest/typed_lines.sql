-- The data lines of `lines`, which the enclosing statement defines, with their typed cells.
WITH split AS (
    SELECT *,
           string_split(line_text, ',') AS cells,
           [try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT) FOR cell IN cells] AS integers
    FROM lines
    WHERE NOT starts_with(line_text, '#') AND trim(line_text) <> ''
)
SELECT line_id, file_name, line_no, line_text,
       integers[1] AS transaction_id,
       try_strptime(regexp_extract(cells[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS tx_datetime,
       integers[3] AS customer_id,
       integers[4] AS terminal_id,
       try_cast(regexp_extract(cells[5], '^([+-]?\d+(\.\d+)?|NaN)$') AS DOUBLE) AS tx_amount,
       integers[6] AS tx_time_seconds,
       integers[7] AS tx_time_days,
       integers[8] AS tx_fraud,
       integers[9] AS tx_fraud_scenario
FROM split
