SELECT transaction_id, message_id, fraud_probability, prediction,
       count(*) OVER (PARTITION BY transaction_id) AS n_deliveries
FROM {{scored_messages}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY arrived_at DESC, message_id DESC) = 1
