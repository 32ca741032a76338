WITH judged AS (
    SELECT *,
           CASE WHEN NOT {{is_complete}} THEN 'incomplete'
                WHEN tx_amount <= 0 THEN 'bad_amount'
                WHEN customer_id <= 0 THEN 'bad_customer'
                ELSE 'sound' END AS fate
    FROM {{typed_transactions}}
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, fate ORDER BY tx_datetime) AS copy_no
    FROM judged
)
SELECT tx_datetime::DATE AS tx_date,
       count(*) AS n_rows,
       count(*) FILTER (fate = 'incomplete') AS n_incomplete,
       count(*) FILTER (fate = 'bad_amount') AS n_bad_amount,
       count(*) FILTER (fate = 'bad_customer') AS n_bad_customer,
       count(*) FILTER (fate = 'sound' AND copy_no > 1) AS n_duplicate,
       count(*) FILTER (fate = 'sound' AND copy_no = 1) AS n_kept
FROM numbered
GROUP BY ALL
