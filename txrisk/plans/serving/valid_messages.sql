-- The messages that can be scored, with their events.
SELECT *, {{feature_list}} AS features
FROM scoring_messages
JOIN (SELECT * FROM {{decode_messages}} WHERE COLUMNS(*) IS NOT NULL) USING (message_id)
