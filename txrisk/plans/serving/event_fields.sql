-- The 18 event fields in their order, with their types.
SELECT *
FROM (VALUES
    (1, 'transaction_id', 'bigint'), (2, 'ts', 'timestamp'), (3, 'tx_amount', 'double'),
    (4, 'is_weekend', 'int'), (5, 'is_night', 'int'),
    (6, 'customer_id_nb_tx_1', 'bigint'), (7, 'customer_id_avg_amount_1', 'double'),
    (8, 'customer_id_nb_tx_7', 'bigint'), (9, 'customer_id_avg_amount_7', 'double'),
    (10, 'customer_id_nb_tx_30', 'bigint'), (11, 'customer_id_avg_amount_30', 'double'),
    (12, 'terminal_id_nb_tx_1', 'bigint'), (13, 'terminal_id_risk_1', 'double'),
    (14, 'terminal_id_nb_tx_7', 'bigint'), (15, 'terminal_id_risk_7', 'double'),
    (16, 'terminal_id_nb_tx_30', 'bigint'), (17, 'terminal_id_risk_30', 'double'),
    (18, 'tx_fraud', 'int')
) AS fields(place, field_name, field_type)
