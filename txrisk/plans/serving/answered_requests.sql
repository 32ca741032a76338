-- Every request with the serving version's answer.
WITH texts AS (SELECT request_id AS id, request_body AS text FROM predict_requests),
to_score AS (
    SELECT id AS request_id,
           any_value(try_cast(spelling AS BIGINT)) FILTER (place = 1) AS transaction_id,
           list(number ORDER BY place)[3:17] AS features
    FROM {{json_fields}}
    GROUP BY id
    HAVING bool_and(converts)
)
SELECT request_id, received_at, prediction IS NOT NULL AS accepted, transaction_id, prediction
FROM predict_requests LEFT JOIN {{served}} USING (request_id)
