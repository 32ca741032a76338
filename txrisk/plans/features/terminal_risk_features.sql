SELECT transaction_id, terminal_id, COLUMNS('^terminal_id_')
FROM {{build_feature_table_job}}
