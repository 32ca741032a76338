SELECT row_number() OVER (ORDER BY ts, transaction_id) AS row_position,
       transaction_id, ts, customer_id, terminal_id, tx_amount, tx_fraud
FROM (SELECT *, date_trunc('second', tx_datetime) AS ts FROM {{clean_transactions}})
