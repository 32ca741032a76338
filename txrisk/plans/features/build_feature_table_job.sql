WITH payments AS {{clean_transactions}}
SELECT * FROM {{derived_features}}
