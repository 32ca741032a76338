-- The ROC area is taken from the frauds' ranks, where tied rows share the mean of theirs.
WITH payments AS (
    SELECT *, floor(epoch(tx_datetime) / 3600)::BIGINT AS hour_no,
           unnest([1, 3, 7, 14]) AS delay_days
    FROM {{clean_transactions}}
),
risks AS (
    SELECT delay_days, tx_fraud, coalesce(avg(tx_fraud) OVER known, 0) AS risk
    FROM payments
    WINDOW known AS (
        PARTITION BY delay_days, terminal_id ORDER BY hour_no
        RANGE BETWEEN 24 * (delay_days + 7) PRECEDING AND 24 * delay_days + 1 PRECEDING)
),
ranked AS (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank
    FROM risks
    WHERE tx_fraud IN (0, 1)
    WINDOW by_risk AS (PARTITION BY delay_days ORDER BY risk)
)
SELECT delay_days,
       count(*) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_frauds,
       (avg(mean_rank) FILTER (tx_fraud = 1) - (n_frauds + 1) / 2)
           / nullif(n_rows - n_frauds, 0) AS roc_auc
FROM ranked
GROUP BY delay_days
