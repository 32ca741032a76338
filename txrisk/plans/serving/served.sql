-- The rows of `to_score`, which the enclosing statement defines, with the serving version's score.
SELECT to_score.*,
       intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 16)]) AS margin,
       1 / (1 + exp(-margin)) AS fraud_probability,
       (margin > 0)::DOUBLE AS prediction
FROM to_score JOIN model_versions ON model_version = 2
