WITH decided AS (
    SELECT model_version, tx_fraud, threshold_pct::INT AS threshold_pct,
           (probability > threshold_pct / 100)::INT AS flagged
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM {{tested_versions}})
)
SELECT model_version, threshold_pct,
       count(*) FILTER (flagged = 1 AND tx_fraud = 1) AS true_positives,
       count(*) FILTER (flagged = 1 AND tx_fraud = 0) AS false_positives,
       {{percent_caught}} AS recall_pct,
       100 * avg(flagged) FILTER (tx_fraud = 0) AS false_alarm_pct,
       100 * avg(tx_fraud) FILTER (flagged = 1) AS precision_pct
FROM decided
GROUP BY model_version, threshold_pct
