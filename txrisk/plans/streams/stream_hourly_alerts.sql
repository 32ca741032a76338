SELECT date_trunc('hour', ts) AS hour_start,
       count(*) AS n_scored,
       count(*) FILTER (prediction = 1) AS n_alerts,
       100 * avg(prediction) AS alert_pct,
       sum(prediction * tx_amount) AS alert_amount
FROM {{scored_messages}}
GROUP BY ALL
