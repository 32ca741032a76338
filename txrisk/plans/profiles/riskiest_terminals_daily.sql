WITH payments AS (SELECT *, tx_datetime::DATE AS paid_on FROM {{clean_transactions}}),
risks AS (
    SELECT tx_date, terminal_id,
           count(*) AS n_tx,
           sum(tx_fraud)::BIGINT AS n_frauds,
           n_frauds / n_tx AS risk
    FROM (SELECT DISTINCT paid_on AS tx_date FROM payments)
    JOIN payments ON paid_on BETWEEN tx_date - 14 AND tx_date - 8
    GROUP BY tx_date, terminal_id
)
SELECT tx_date,
       (row_number() OVER ranking)::INT AS risk_rank,
       terminal_id, n_tx, n_frauds, risk
FROM risks
WHERE risk > 0
WINDOW ranking AS (PARTITION BY tx_date ORDER BY risk DESC, n_tx DESC, terminal_id)
QUALIFY risk_rank <= 10
