SELECT period_name,
       count(ts) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_frauds,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM (VALUES ('train'), ('test'), ('validation'), ('neither')) AS periods(period_name)
LEFT JOIN {{stored_features}} ON CASE period_name
    WHEN 'train' THEN in_train
    WHEN 'test' THEN in_test
    WHEN 'validation' THEN in_validation
    ELSE NOT in_train AND NOT in_test END
GROUP BY period_name
