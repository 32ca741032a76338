-- One row for each event field of each message.
WITH texts AS (SELECT message_id AS id, msg_value AS text FROM scoring_messages)
SELECT * RENAME (id AS message_id) FROM {{json_fields}}
