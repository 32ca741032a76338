-- The feature table of `payments`, clean rows that the enclosing statement defines.
SELECT * EXCLUDE (second_no, hour_no) REPLACE (strftime(ts, '%Y-%m-%d %H:%M:%S') AS tx_datetime),
       year(ts)::INT AS year,
       month(ts)::INT AS month,
       day(ts)::INT AS day,
       (dayofweek(ts) IN (0, 6))::INT AS is_weekend,
       (hour(ts) <= 6)::INT AS is_night,
       count(*) OVER c1 AS customer_id_nb_tx_1,
       avg(tx_amount) OVER c1 AS customer_id_avg_amount_1,
       count(*) OVER c7 AS customer_id_nb_tx_7,
       avg(tx_amount) OVER c7 AS customer_id_avg_amount_7,
       count(*) OVER c30 AS customer_id_nb_tx_30,
       avg(tx_amount) OVER c30 AS customer_id_avg_amount_30,
       count(*) OVER t1 AS terminal_id_nb_tx_1,
       coalesce(avg(tx_fraud) OVER t1, 0) AS terminal_id_risk_1,
       count(*) OVER t7 AS terminal_id_nb_tx_7,
       coalesce(avg(tx_fraud) OVER t7, 0) AS terminal_id_risk_7,
       count(*) OVER t30 AS terminal_id_nb_tx_30,
       coalesce(avg(tx_fraud) OVER t30, 0) AS terminal_id_risk_30
FROM (
    SELECT *,
           date_trunc('second', tx_datetime) AS ts,
           epoch(ts)::BIGINT AS second_no,
           floor(second_no / 3600)::BIGINT AS hour_no
    FROM payments
)
WINDOW
    c1 AS (PARTITION BY customer_id ORDER BY second_no RANGE (1 * 86400) PRECEDING),
    c7 AS (PARTITION BY customer_id ORDER BY second_no RANGE (7 * 86400) PRECEDING),
    c30 AS (PARTITION BY customer_id ORDER BY second_no RANGE (30 * 86400) PRECEDING),
    t1 AS (PARTITION BY terminal_id ORDER BY hour_no RANGE BETWEEN 192 PRECEDING AND 169 PRECEDING),
    t7 AS (PARTITION BY terminal_id ORDER BY hour_no RANGE BETWEEN 336 PRECEDING AND 169 PRECEDING),
    t30 AS (PARTITION BY terminal_id ORDER BY hour_no RANGE BETWEEN 888 PRECEDING AND 169 PRECEDING)
