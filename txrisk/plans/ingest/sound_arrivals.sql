-- The arrivals that pass the cleaning rules, with their times as zoneless UTC.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at,
                  make_timestamp(epoch_us(tx_datetime)) AS tx_datetime)
FROM tx_arrivals
WHERE {{is_sound}}
