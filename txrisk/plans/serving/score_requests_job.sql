SELECT request_id, accepted, transaction_id, prediction FROM {{answered_requests}}
