WITH lines AS (SELECT * FROM tx_file_lines),
judged AS (SELECT *, {{is_complete}} AS complete, {{is_sound}} AS sound FROM {{typed_lines}})
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND tx_amount <= 0) AS n_bad_amount,
       count(*) FILTER (complete AND tx_amount > 0 AND customer_id <= 0) AS n_bad_customer,
       count(*) FILTER (sound) AS n_sound,
       min(tx_datetime) FILTER (sound) AS first_tx,
       max(tx_datetime) FILTER (sound) AS last_tx
FROM judged
GROUP BY file_name
