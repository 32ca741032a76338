WITH scored AS (
    SELECT *, ts::DATE AS tx_date,
           100 * avg(flagged) FILTER (tx_fraud = 1) OVER last_week AS pooled
    FROM {{scored_features}}
    WHERE usable
    WINDOW last_week AS (
        PARTITION BY model_version ORDER BY ts::DATE RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT model_version, tx_date,
       count(*) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_frauds,
       count(*) FILTER (flagged = 1) AS n_flagged,
       {{percent_caught}} AS recall_pct,
       {{decision_roc}} AS roc,
       any_value(pooled) AS recall_7d_pct
FROM scored
GROUP BY model_version, tx_date
