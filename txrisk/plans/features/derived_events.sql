-- The 18 event fields of `payments`, clean rows that the enclosing statement defines.
SELECT transaction_id, ts, tx_amount, is_weekend, is_night,
       COLUMNS('^(?:customer|terminal)_id_'),
       tx_fraud::INT AS tx_fraud
FROM {{derived_features}}
