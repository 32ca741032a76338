WITH results AS (SELECT transaction_id FROM {{named_records}} WHERE kind = 'result')
SELECT transaction_id, message_id, ts, tx_fraud, fraud_probability, prediction
FROM {{scored_messages}} ANTI JOIN results USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY arrived_at DESC, message_id DESC) = 1
