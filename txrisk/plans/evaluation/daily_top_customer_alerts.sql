WITH customers AS (
    SELECT ts::DATE AS tx_date, customer_id,
           max(margin) AS top_margin,
           max(if(tx_fraud = 1, 1, 0)) AS had_fraud
    FROM {{scored_features}}
    WHERE model_version = 2
    GROUP BY ALL
)
SELECT tx_date,
       (row_number() OVER ranking)::INT AS alert_rank,
       customer_id, top_margin, had_fraud,
       avg(had_fraud) OVER ranking AS precision_at_rank
FROM customers
WINDOW ranking AS (PARTITION BY tx_date ORDER BY top_margin DESC, customer_id)
QUALIFY alert_rank <= 20
