WITH firsts AS (
    SELECT min(stamped_at) FILTER (kind = 'message') AS started,
           min(stamped_at) FILTER (kind = 'result') AS published
    FROM {{named_records}}
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
),
waits AS (
    SELECT started, if(published < started, started, published) AS answered,
           (epoch_us(answered) - epoch_us(started)) // 1000 AS wait_ms
    FROM firsts
    WHERE started IS NOT NULL
),
hours AS (
    SELECT date_trunc('hour', started) AS hour_start, count(*) AS n_transactions,
           count(wait_ms) AS n, list(wait_ms ORDER BY wait_ms NULLS LAST) AS ascending
    FROM waits
    GROUP BY hour_start
)
SELECT hour_start, n_transactions, n_transactions - n AS n_unanswered,
       ascending[(n + 1) // 2] AS median_wait_ms,
       ascending[(99 * n + 99) // 100] AS p99_wait_ms,
       ascending[n] AS max_wait_ms,
       (SELECT count(*) FROM waits
        WHERE started < hour_start + INTERVAL 1 HOUR AND answered >= hour_start + INTERVAL 1 HOUR)
           AS backlog
FROM hours
