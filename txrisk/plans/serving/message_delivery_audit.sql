WITH valid AS (
    SELECT message_id,
           msg_offset > min(msg_offset) OVER (PARTITION BY msg_shard, transaction_id) AS again,
           msg_key IS DISTINCT FROM transaction_id::VARCHAR AS wrong_key,
           epoch_us(max(ts) OVER earlier) - epoch_us(ts) AS lateness
    FROM {{valid_messages}}
    WINDOW earlier AS (PARTITION BY msg_shard ORDER BY msg_offset
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT msg_shard,
       count(*) AS n_messages,
       count(*) FILTER (again IS NULL) AS n_invalid,
       count(*) FILTER (again) AS n_redelivered,
       count(*) FILTER (wrong_key) AS n_wrong_key,
       count(*) FILTER (lateness > 0) AS n_late,
       greatest(max(lateness), 0) // 1_000_000 AS max_late_seconds
FROM scoring_messages LEFT JOIN valid USING (message_id)
GROUP BY msg_shard
