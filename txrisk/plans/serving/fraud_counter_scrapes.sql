WITH intervals AS (
    SELECT make_timestamp((epoch_us(received_at) // 30_000_000 + 1) * 30_000_000) AS scrape_at,
           count(*) AS n_requests,
           count(*) FILTER (NOT accepted) AS n_rejected,
           count(*) FILTER (prediction = 1) AS n_predicted_fraud
    FROM {{answered_requests}}
    GROUP BY ALL
)
SELECT *, (sum(n_predicted_fraud) OVER (ORDER BY scrape_at))::BIGINT AS fraud_total FROM intervals
