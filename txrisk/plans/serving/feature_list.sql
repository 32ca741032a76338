-- A row's 15 features as one list.
[tx_amount, is_weekend, is_night,
 customer_id_nb_tx_1, customer_id_avg_amount_1,
 customer_id_nb_tx_7, customer_id_avg_amount_7,
 customer_id_nb_tx_30, customer_id_avg_amount_30,
 terminal_id_nb_tx_1, terminal_id_risk_1,
 terminal_id_nb_tx_7, terminal_id_risk_7,
 terminal_id_nb_tx_30, terminal_id_risk_30]::DOUBLE[]
