SELECT model_version,
       least(floor(10 * probability), 9)::INT AS probability_bin,
       count(*) AS n_rows,
       avg(probability) AS mean_probability,
       avg(tx_fraud) AS fraud_rate,
       avg((probability - tx_fraud) ** 2) AS brier_score
FROM {{scored_features}}
WHERE usable AND in_test
GROUP BY ALL
