SELECT model_role, model_version::BIGINT AS model_version,
       count(tx_fraud) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_frauds,
       {{percent_caught}} AS recall_pct,
       {{decision_roc}} AS roc
FROM (VALUES ('latest', 3), ('staging', 2)) AS roles(model_role, model_version)
LEFT JOIN (SELECT * FROM {{scored_features}} WHERE usable AND in_validation) USING (model_version)
GROUP BY ALL
