-- The valid messages with the serving version's score.
WITH to_score AS {{valid_messages}}
SELECT * FROM {{served}}
