SELECT * REPLACE (date_trunc('millisecond', ts) AS ts, tx_fraud::INT AS tx_fraud)
FROM {{batch_scoring_job}}
WHERE tx_fraud IS NOT NULL
