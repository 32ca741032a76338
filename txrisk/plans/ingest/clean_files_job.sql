WITH source AS {{parse_transaction_files}}
SELECT * FROM {{cleaned}}
