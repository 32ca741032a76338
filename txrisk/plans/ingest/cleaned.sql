-- The clean rows of `source`, which the enclosing statement defines.
SELECT *
FROM source
WHERE {{is_sound}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY tx_datetime, customer_id, terminal_id, tx_amount,
             tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario) = 1
