WITH history AS (SELECT *, date_trunc('second', tx_datetime) AS ts FROM {{clean_transactions}}),
asked AS (
    SELECT *, date_trunc('second', make_timestamp(epoch_us(tx_datetime))) AS ts
    FROM tx_arrivals
    WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL AND terminal_id IS NOT NULL
),
customer_rows AS (
    SELECT arrival_id, history.tx_amount, date_diff('second', history.ts, asked.ts) AS age
    FROM asked LEFT JOIN history USING (customer_id)
),
terminal_rows AS (
    SELECT arrival_id, history.tx_fraud, date_diff('hour', history.ts, asked.ts) AS age
    FROM asked LEFT JOIN history USING (terminal_id)
)
SELECT arrival_id, ts, COLUMNS('^(?:customer|terminal)_id_')
FROM asked JOIN {{features_by_age}} USING (arrival_id)
