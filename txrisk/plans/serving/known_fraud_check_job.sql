WITH to_score AS (SELECT * FROM {{stored_features}} WHERE tx_fraud = 1)
SELECT transaction_id,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text,
       scorable AS accepted,
       CASE WHEN scorable THEN prediction END AS prediction
FROM {{served}}
