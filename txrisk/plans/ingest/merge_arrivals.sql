WITH history AS {{clean_transactions}},
latest AS (
    SELECT * EXCLUDE (arrival_id, arrived_at)
    FROM {{sound_arrivals}}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
)
SELECT latest.*,
       CASE WHEN history.transaction_id IS NULL THEN 'inserted'
            WHEN latest <> history THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM latest LEFT JOIN history ON latest.transaction_id = history.transaction_id
UNION ALL
SELECT *, 'unchanged' FROM history ANTI JOIN latest USING (transaction_id)
