WITH labelled AS (
    SELECT *, sum(flagged) OVER (PARTITION BY message_id) AS n_flags
    FROM {{messages_by_version}}
    WHERE tx_fraud IN (0, 1)
)
SELECT model_version,
       count(message_id) AS n_scored,
       count(*) FILTER (flagged = 1 AND tx_fraud = 1) AS true_positives,
       count(*) FILTER (flagged = 1 AND tx_fraud = 0) AS false_positives,
       count(*) FILTER (flagged = 1 AND n_flags = 1) AS n_flagged_alone,
       {{percent_caught}} AS recall_pct,
       {{decision_roc}} AS roc
FROM model_versions LEFT JOIN labelled USING (model_version)
WHERE model_version IN (2, 3)
GROUP BY model_version
