SELECT model_version,
       count(*) FILTER (flagged = 1 AND tx_fraud = 1) AS true_positives,
       count(*) FILTER (flagged = 1 AND tx_fraud = 0) AS false_positives,
       count(*) FILTER (flagged = 0 AND tx_fraud = 1) AS false_negatives,
       count(*) FILTER (flagged = 0 AND tx_fraud = 0) AS true_negatives,
       {{percent_caught}} AS recall_pct,
       100 * avg(tx_fraud) FILTER (flagged = 1) AS precision_pct,
       {{decision_roc}} AS roc
FROM {{tested_versions}}
GROUP BY model_version
