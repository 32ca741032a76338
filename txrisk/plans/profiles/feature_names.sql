-- The 15 features, by their place in the list, counting from 1.
SELECT place - 2 AS place, field_name AS feature_name
FROM {{event_fields}}
WHERE place BETWEEN 3 AND 17
