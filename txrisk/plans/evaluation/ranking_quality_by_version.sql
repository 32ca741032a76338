WITH ranked AS (
    SELECT *,
           avg(tx_fraud) OVER (PARTITION BY model_version ORDER BY margin DESC) AS fraud_share,
           sum(1 - tx_fraud) OVER (PARTITION BY model_version ORDER BY margin) AS genuine_up_to,
           sum(1 - tx_fraud) OVER (PARTITION BY model_version, margin) AS genuine_tied,
           sum(1 - tx_fraud) OVER (PARTITION BY model_version) AS genuine
    FROM {{tested_versions}}
)
SELECT model_version,
       count(tx_fraud) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_frauds,
       avg((genuine_up_to - genuine_tied / 2) / nullif(genuine, 0))
           FILTER (tx_fraud = 1) AS roc_auc,
       avg(fraud_share) FILTER (tx_fraud = 1) AS average_precision
FROM ranked
GROUP BY model_version
