SELECT transaction_id, customer_id, ts, COLUMNS('^customer_id_')
FROM {{build_feature_table_job}}
