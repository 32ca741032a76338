-- Whether a row has all nine values.
transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL
AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
