SELECT count(*) AS n_rows,
       strftime(min(tx_datetime), '%Y-%m-%d %H:%M:%S') AS min_date,
       strftime(max(tx_datetime), '%Y-%m-%d %H:%M:%S') AS max_date,
       min(tx_time_days) AS min_time_days,
       max(tx_time_days) AS max_time_days
FROM {{typed_transactions}}
