-- The valid messages with the margins of the staging and the latest version.
SELECT *,
       intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 16)]) AS margin,
       (margin > 0)::INT AS flagged
FROM {{valid_messages}} JOIN model_versions ON model_version IN (2, 3)
