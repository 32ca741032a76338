WITH named AS {{named_records}},
messages AS (SELECT * FROM named WHERE kind = 'message'),
results AS (SELECT * FROM named WHERE kind = 'result'),
counted AS (
    SELECT *,
           (SELECT count(*) FROM scoring_quarantine WHERE message_id = m.record_id) AS n_quarantined,
           (SELECT count(*) FROM results WHERE transaction_id = m.transaction_id) AS n_published
    FROM messages m
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id
                              ORDER BY n_quarantined > 0, stamped_at, record_id) AS place,
           count(*) OVER (PARTITION BY transaction_id) AS n_sent
    FROM counted
),
dealt AS (
    SELECT *,
           if(place = n_sent, greatest(n_published - place + 1, 0), (place <= n_published)::BIGINT)
               AS n_results
    FROM placed
)
SELECT if(n_results + n_quarantined = 0, 'no_outcome', 'several_outcomes') AS finding,
       record_id, transaction_id, n_results, n_quarantined
FROM dealt
WHERE n_results + n_quarantined <> 1
UNION ALL
SELECT 'stray_result', record_id, transaction_id, NULL, NULL
FROM results ANTI JOIN messages USING (transaction_id)
UNION ALL
SELECT 'stray_quarantine', quarantine_id, NULL, NULL, NULL
FROM scoring_quarantine ANTI JOIN scoring_messages USING (message_id)
