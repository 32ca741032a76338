SELECT transaction_id, terminal_id, hour_bucket,
       count(*) OVER d0 AS nb_tx_delay,
       (sum(tx_fraud) OVER d0)::BIGINT AS nb_fraud_delay,
       count(*) OVER d1 AS nb_tx_delay_1,
       (sum(tx_fraud) OVER d1)::BIGINT AS nb_fraud_delay_1,
       count(*) OVER d7 AS nb_tx_delay_7,
       (sum(tx_fraud) OVER d7)::BIGINT AS nb_fraud_delay_7,
       count(*) OVER d30 AS nb_tx_delay_30,
       (sum(tx_fraud) OVER d30)::BIGINT AS nb_fraud_delay_30
FROM (SELECT *, floor(epoch(tx_datetime) / 3600)::BIGINT AS hour_bucket FROM {{clean_transactions}})
WINDOW d0 AS (PARTITION BY terminal_id ORDER BY hour_bucket RANGE 168 PRECEDING),
       d1 AS (PARTITION BY terminal_id ORDER BY hour_bucket RANGE 192 PRECEDING),
       d7 AS (PARTITION BY terminal_id ORDER BY hour_bucket RANGE 336 PRECEDING),
       d30 AS (PARTITION BY terminal_id ORDER BY hour_bucket RANGE 888 PRECEDING)
