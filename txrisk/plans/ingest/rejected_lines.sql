WITH lines AS (SELECT * FROM tx_file_lines),
judged AS (
    SELECT *,
           CASE WHEN NOT {{is_complete}} THEN 'incomplete'
                WHEN tx_amount <= 0 THEN 'bad_amount'
                WHEN customer_id <= 0 THEN 'bad_customer' END AS fault
    FROM {{typed_lines}}
)
SELECT line_id, file_name, line_no, line_text,
       coalesce(fault, 'duplicate') AS reason,
       CASE WHEN transaction_id IS NULL THEN 'transaction_id'
            WHEN tx_datetime IS NULL THEN 'tx_datetime'
            WHEN customer_id IS NULL THEN 'customer_id'
            WHEN terminal_id IS NULL THEN 'terminal_id'
            WHEN tx_amount IS NULL OR isnan(tx_amount) THEN 'tx_amount'
            WHEN tx_time_seconds IS NULL THEN 'tx_time_seconds'
            WHEN tx_time_days IS NULL THEN 'tx_time_days'
            WHEN tx_fraud IS NULL THEN 'tx_fraud'
            WHEN tx_fraud_scenario IS NULL THEN 'tx_fraud_scenario' END AS bad_column
FROM judged
QUALIFY fault IS NOT NULL OR row_number() OVER (
    PARTITION BY transaction_id, fault
    ORDER BY tx_datetime, customer_id, terminal_id, tx_amount,
             tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario, line_id) > 1
