-- Every scorable stored row with every version's score.
SELECT stored.*, model_version,
       intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 16)]) AS margin,
       1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INT AS flagged
FROM {{stored_features}} AS stored, model_versions
WHERE scorable
