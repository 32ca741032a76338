WITH history AS {{clean_transactions}},
firsts AS (
    SELECT *
    FROM {{sound_arrivals}} ANTI JOIN history USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_id) = 1
),
known AS (
    SELECT *, date_trunc('second', tx_datetime) AS ts
    FROM (
        SELECT *, row_number() OVER (ORDER BY arrived_at, arrival_id) AS turn FROM firsts
        UNION ALL BY NAME
        SELECT *, 0 AS turn FROM history
    )
),
kept AS (
    SELECT *, (dayofweek(ts) IN (0, 6))::INT AS is_weekend, (hour(ts) <= 6)::INT AS is_night
    FROM known
    WHERE turn > 0
),
customer_rows AS (
    SELECT kept.arrival_id, known.tx_amount, date_diff('second', known.ts, kept.ts) AS age
    FROM kept JOIN known ON known.customer_id = kept.customer_id AND known.turn <= kept.turn
),
terminal_rows AS (
    SELECT kept.arrival_id, known.tx_fraud, date_diff('hour', known.ts, kept.ts) AS age
    FROM kept JOIN known ON known.terminal_id = kept.terminal_id AND known.turn <= kept.turn
),
to_score AS (
    SELECT *, {{feature_list}} AS features FROM kept JOIN {{features_by_age}} USING (arrival_id)
)
SELECT arrival_id, transaction_id, customer_id_nb_tx_7, terminal_id_risk_7,
       fraud_probability, prediction
FROM {{served}}
