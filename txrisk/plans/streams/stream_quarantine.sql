SELECT message_id, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN malformed THEN 'malformed'
            WHEN json_kind = 'NULL' THEN 'missing'
            ELSE 'ill_typed' END AS reason,
       if(malformed, NULL, field_name) AS field_name
FROM scoring_messages JOIN {{message_fields}} USING (message_id)
WHERE NOT well_typed
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY place) = 1
