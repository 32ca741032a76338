WITH texts AS (SELECT request_id AS id, request_body AS text FROM predict_requests)
SELECT DISTINCT id AS request_id,
       if(malformed, 'body', field_name) AS field_name,
       CASE WHEN malformed THEN 'malformed'
            WHEN json_kind = 'NULL' THEN 'missing'
            ELSE 'ill_typed' END AS error_kind
FROM {{json_fields}}
WHERE NOT converts
