WITH aged AS (
    SELECT *,
           date_trunc('hour', max(tx_datetime) OVER (PARTITION BY terminal_id)) AS last_hour,
           date_diff('hour', date_trunc('hour', tx_datetime), last_hour) AS age
    FROM (SELECT DISTINCT * FROM {{typed_transactions}} WHERE {{is_sound}})
)
SELECT terminal_id, last_hour,
       count(*) FILTER (age BETWEEN 169 AND 192) AS terminal_id_nb_tx_1,
       coalesce(avg(tx_fraud) FILTER (age BETWEEN 169 AND 192), 0) AS terminal_id_risk_1,
       count(*) FILTER (age BETWEEN 169 AND 336) AS terminal_id_nb_tx_7,
       coalesce(avg(tx_fraud) FILTER (age BETWEEN 169 AND 336), 0) AS terminal_id_risk_7,
       count(*) FILTER (age BETWEEN 169 AND 888) AS terminal_id_nb_tx_30,
       coalesce(avg(tx_fraud) FILTER (age BETWEEN 169 AND 888), 0) AS terminal_id_risk_30
FROM aged
GROUP BY terminal_id, last_hour
