SELECT tx_date, tx_fraud, tx_fraud_scenario,
       count(*) AS n_tx,
       sum(tx_amount) AS total_amount,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT terminal_id) AS n_terminals,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY tx_date) AS pct_of_day
FROM (SELECT *, tx_datetime::DATE AS tx_date FROM {{clean_transactions}})
GROUP BY tx_date, tx_fraud, tx_fraud_scenario
