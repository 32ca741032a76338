SELECT message_id, transaction_id, model_version,
       1 / (1 + exp(-margin)) AS fraud_probability,
       flagged::DOUBLE AS prediction
FROM {{messages_by_version}}
WHERE model_version = if(arrived_at < TIMESTAMPTZ '2022-12-01 00:00:00Z', 2, 3)
