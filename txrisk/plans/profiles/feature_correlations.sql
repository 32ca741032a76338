WITH named AS (SELECT * FROM {{feature_names}} UNION ALL SELECT 16, 'tx_fraud'),
training AS (
    SELECT list_append(features, tx_fraud) AS v FROM {{stored_features}} WHERE usable AND in_train
)
SELECT a.feature_name AS column_a,
       b.feature_name AS column_b,
       CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
            THEN corr(v[a.place], v[b.place]) END AS correlation
FROM named AS a
JOIN named AS b ON a.place < b.place
LEFT JOIN training ON true
GROUP BY column_a, column_b
