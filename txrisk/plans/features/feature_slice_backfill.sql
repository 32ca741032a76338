WITH payments AS {{clean_transactions}}
SELECT ts::DATE AS tx_date, *
FROM {{derived_events}}
WHERE ts::DATE BETWEEN DATE '2022-11-26' AND DATE '2022-12-03'
