WITH scored AS {{scored_features}}
SELECT transaction_id, staging.tx_fraud,
       staging.probability AS probability_staging,
       latest.probability AS probability_latest,
       if(staging.flagged = 1, 'staging', 'latest') AS flagged_by,
       CASE staging.tx_fraud WHEN staging.flagged THEN 'staging'
                             WHEN latest.flagged THEN 'latest' END AS correct_role
FROM scored AS staging JOIN scored AS latest USING (transaction_id)
WHERE staging.model_version = 2 AND latest.model_version = 3 AND staging.flagged <> latest.flagged
