WITH aged AS (
    SELECT *,
           date_trunc('second', tx_datetime) AS ts,
           date_diff('second', ts, TIMESTAMP '2022-12-04') / 86400 AS age
    FROM {{clean_transactions}}
)
SELECT customer_id,
       max(ts) AS last_ts,
       count(*) FILTER (age <= 1) AS customer_id_nb_tx_1,
       avg(tx_amount) FILTER (age <= 1) AS customer_id_avg_amount_1,
       count(*) FILTER (age <= 7) AS customer_id_nb_tx_7,
       avg(tx_amount) FILTER (age <= 7) AS customer_id_avg_amount_7,
       count(*) FILTER (age <= 30) AS customer_id_nb_tx_30,
       avg(tx_amount) FILTER (age <= 30) AS customer_id_avg_amount_30
FROM aged
WHERE age >= 0
GROUP BY customer_id
