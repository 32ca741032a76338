SELECT feature_name, tx_fraud,
       count(value) AS n_values,
       count(*) - count(value) AS n_missing,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM {{feature_values}}
WHERE tx_fraud IN (0, 1)
GROUP BY feature_name, tx_fraud
