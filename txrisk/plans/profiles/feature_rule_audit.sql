WITH checked AS (
    SELECT transaction_id,
           unnest(CASE WHEN NOT scorable THEN ['missing'] ELSE [
               CASE WHEN is_weekend <> (dayofweek(ts) IN (0, 6))::INT THEN 'weekend' END,
               CASE WHEN is_night <> (hour(ts) <= 6)::INT THEN 'night' END,
               CASE WHEN customer_id_nb_tx_1 < 1
                      OR customer_id_nb_tx_7 < customer_id_nb_tx_1
                      OR customer_id_nb_tx_30 < customer_id_nb_tx_7 THEN 'customer_counts' END,
               CASE WHEN terminal_id_nb_tx_1 < 0
                      OR terminal_id_nb_tx_7 < terminal_id_nb_tx_1
                      OR terminal_id_nb_tx_30 < terminal_id_nb_tx_7 THEN 'terminal_counts' END,
               CASE WHEN least(terminal_id_risk_1, terminal_id_risk_7, terminal_id_risk_30) < 0
                      OR greatest(terminal_id_risk_1, terminal_id_risk_7, terminal_id_risk_30) > 1
                    THEN 'risk_range' END
           ] END) AS rule_name
    FROM {{stored_features}}
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
