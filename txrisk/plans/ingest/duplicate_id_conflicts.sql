-- A value is wrapped in a list so that null counts as one.
SELECT transaction_id,
       count(*) AS n_rows,
       count(DISTINCT t) AS n_variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [tx_datetime]) > 1 THEN 'tx_datetime' END,
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [terminal_id]) > 1 THEN 'terminal_id' END,
           CASE WHEN count(DISTINCT [tx_amount]) > 1 THEN 'tx_amount' END,
           CASE WHEN count(DISTINCT [tx_time_seconds]) > 1 THEN 'tx_time_seconds' END,
           CASE WHEN count(DISTINCT [tx_time_days]) > 1 THEN 'tx_time_days' END,
           CASE WHEN count(DISTINCT [tx_fraud]) > 1 THEN 'tx_fraud' END,
           CASE WHEN count(DISTINCT [tx_fraud_scenario]) > 1 THEN 'tx_fraud_scenario' END
       ) AS differing_columns
FROM card_transactions AS t
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
