-- Whether a row passes the cleaning rules.
{{is_complete}} AND tx_amount > 0 AND customer_id > 0
