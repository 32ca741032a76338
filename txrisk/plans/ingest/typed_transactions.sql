-- The uncleaned transactions, with their times as zoneless UTC.
SELECT * REPLACE (make_timestamp(epoch_us(tx_datetime)) AS tx_datetime)
FROM card_transactions
