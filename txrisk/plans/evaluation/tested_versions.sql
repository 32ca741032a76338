-- Every version with its scores of the usable test rows, or with nulls if there are none.
SELECT model_version, tx_fraud, margin, probability, flagged
FROM model_versions
LEFT JOIN (SELECT * FROM {{scored_features}} WHERE usable AND in_test) USING (model_version)
