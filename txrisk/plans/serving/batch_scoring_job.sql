SELECT transaction_id, ts, tx_fraud, probability AS fraud_probability, flagged::DOUBLE AS prediction
FROM {{scored_features}}
WHERE model_version = 2
