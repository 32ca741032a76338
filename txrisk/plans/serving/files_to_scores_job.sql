WITH payments AS {{clean_files_job}},
to_score AS (SELECT *, {{feature_list}} AS features FROM {{derived_features}})
SELECT transaction_id, ts, tx_fraud, fraud_probability, prediction FROM {{served}}
