-- The messages and the results, each with the transaction that its value names, if any.
WITH records AS (
    SELECT 'message' AS kind, message_id AS record_id, arrived_at AS stamped_at, msg_value
    FROM scoring_messages
    UNION ALL
    SELECT 'result', result_id, published_at, msg_value FROM scoring_results
)
SELECT * EXCLUDE (msg_value),
       CASE WHEN json_valid(msg_value) THEN
           if(json_type(msg_value, '$.transaction_id') IN ('BIGINT', 'UBIGINT'),
              try_cast(json_extract_string(msg_value, '$.transaction_id') AS BIGINT), NULL)
       END AS transaction_id
FROM records
