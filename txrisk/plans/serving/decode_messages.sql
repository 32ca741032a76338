WITH spellings AS (
    SELECT message_id, list(if(well_typed, spelling, NULL) ORDER BY place) AS f
    FROM {{message_fields}}
    GROUP BY message_id
)
SELECT message_id,
       f[1]::BIGINT AS transaction_id,
       make_timestamp(epoch_us(
           if(regexp_matches(f[2], '(Z|[+-]\d\d:\d\d)$'), f[2], f[2] || 'Z')::TIMESTAMPTZ)) AS ts,
       f[3]::DOUBLE AS tx_amount, f[4]::INT AS is_weekend, f[5]::INT AS is_night,
       f[6]::BIGINT AS customer_id_nb_tx_1, f[7]::DOUBLE AS customer_id_avg_amount_1,
       f[8]::BIGINT AS customer_id_nb_tx_7, f[9]::DOUBLE AS customer_id_avg_amount_7,
       f[10]::BIGINT AS customer_id_nb_tx_30, f[11]::DOUBLE AS customer_id_avg_amount_30,
       f[12]::BIGINT AS terminal_id_nb_tx_1, f[13]::DOUBLE AS terminal_id_risk_1,
       f[14]::BIGINT AS terminal_id_nb_tx_7, f[15]::DOUBLE AS terminal_id_risk_7,
       f[16]::BIGINT AS terminal_id_nb_tx_30, f[17]::DOUBLE AS terminal_id_risk_30,
       f[18]::INT AS tx_fraud
FROM spellings
