WITH aged AS (
    SELECT *,
           date_trunc('second', max(tx_datetime) OVER (PARTITION BY customer_id)) AS last_ts,
           date_diff('second', date_trunc('second', tx_datetime), last_ts) / 86400 AS age
    FROM (SELECT DISTINCT * FROM {{typed_transactions}} WHERE {{is_sound}})
)
SELECT customer_id, last_ts,
       count(*) FILTER (age <= 1) AS customer_id_nb_tx_1,
       avg(tx_amount) FILTER (age <= 1) AS customer_id_avg_amount_1,
       count(*) FILTER (age <= 7) AS customer_id_nb_tx_7,
       avg(tx_amount) FILTER (age <= 7) AS customer_id_avg_amount_7,
       count(*) FILTER (age <= 30) AS customer_id_nb_tx_30,
       avg(tx_amount) FILTER (age <= 30) AS customer_id_avg_amount_30
FROM aged
GROUP BY customer_id, last_ts
