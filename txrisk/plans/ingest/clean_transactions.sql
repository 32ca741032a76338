WITH source AS {{typed_transactions}}
SELECT * FROM {{cleaned}}
