SELECT model_version, tx_fraud_scenario,
       count(*) AS n_frauds,
       count(*) FILTER (flagged = 1) AS n_caught,
       {{percent_caught}} AS recall_pct,
       sum(flagged * tx_amount) AS amount_caught,
       sum((1 - flagged) * tx_amount) AS amount_missed
FROM {{scored_features}}
WHERE tx_fraud = 1
GROUP BY model_version, tx_fraud_scenario
