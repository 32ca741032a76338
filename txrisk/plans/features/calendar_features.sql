SELECT transaction_id,
       date_trunc('second', tx_datetime) AS ts,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text,
       year(ts)::INT AS year,
       month(ts)::INT AS month,
       day(ts)::INT AS day,
       (dayofweek(ts) IN (0, 6))::INT AS is_weekend,
       (hour(ts) <= 6)::INT AS is_night,
       floor(epoch(ts) / 3600)::BIGINT AS hour_bucket
FROM {{typed_transactions}}
