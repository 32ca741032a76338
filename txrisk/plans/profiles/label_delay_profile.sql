WITH corrections AS (
    SELECT floor((epoch_us(a.arrived_at) - epoch_us(h.tx_datetime)) / 86400e6)::BIGINT
               AS delay_days,
           a.tx_fraud
    FROM {{clean_transactions}} AS h JOIN {{sound_arrivals}} AS a USING (transaction_id)
    WHERE a.tx_fraud <> h.tx_fraud
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_id) = 1
)
SELECT delay_days,
       count(*) AS n_corrections,
       count(*) FILTER (tx_fraud = 1) AS n_to_fraud,
       100 * sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_pct
FROM corrections
GROUP BY delay_days
