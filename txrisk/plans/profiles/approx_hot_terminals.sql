WITH traffic AS (
    SELECT 'all' AS traffic_kind, terminal_id FROM card_transactions
    UNION ALL
    SELECT 'fraud', terminal_id FROM card_transactions WHERE tx_fraud = 1
)
SELECT traffic_kind, terminal_id,
       count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY traffic_kind))::BIGINT AS n_total
FROM traffic
WHERE terminal_id IS NOT NULL
GROUP BY traffic_kind, terminal_id
QUALIFY 100 * approx_rows >= n_total
