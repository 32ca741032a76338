-- Each arrival's history features. The enclosing statement defines the rows that an arrival sees:
-- `customer_rows` with their age in seconds, and `terminal_rows` with their age in clock hours.
SELECT *
FROM (
    SELECT arrival_id,
           count(*) FILTER (age BETWEEN 0 AND 1 * 86400) AS customer_id_nb_tx_1,
           avg(tx_amount) FILTER (age BETWEEN 0 AND 1 * 86400) AS customer_id_avg_amount_1,
           count(*) FILTER (age BETWEEN 0 AND 7 * 86400) AS customer_id_nb_tx_7,
           avg(tx_amount) FILTER (age BETWEEN 0 AND 7 * 86400) AS customer_id_avg_amount_7,
           count(*) FILTER (age BETWEEN 0 AND 30 * 86400) AS customer_id_nb_tx_30,
           avg(tx_amount) FILTER (age BETWEEN 0 AND 30 * 86400) AS customer_id_avg_amount_30
    FROM customer_rows
    GROUP BY arrival_id
) JOIN (
    SELECT arrival_id,
           count(*) FILTER (age BETWEEN 169 AND 192) AS terminal_id_nb_tx_1,
           coalesce(avg(tx_fraud) FILTER (age BETWEEN 169 AND 192), 0) AS terminal_id_risk_1,
           count(*) FILTER (age BETWEEN 169 AND 336) AS terminal_id_nb_tx_7,
           coalesce(avg(tx_fraud) FILTER (age BETWEEN 169 AND 336), 0) AS terminal_id_risk_7,
           count(*) FILTER (age BETWEEN 169 AND 888) AS terminal_id_nb_tx_30,
           coalesce(avg(tx_fraud) FILTER (age BETWEEN 169 AND 888), 0) AS terminal_id_risk_30
    FROM terminal_rows
    GROUP BY arrival_id
) USING (arrival_id)
