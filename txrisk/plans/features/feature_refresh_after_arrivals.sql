WITH stored AS (WITH payments AS {{clean_transactions}} SELECT * FROM {{derived_events}}),
rebuilt AS (WITH payments AS {{merge_arrivals}} SELECT * FROM {{derived_events}}),
stored_values AS (UNPIVOT stored ON COLUMNS(* EXCLUDE (transaction_id, ts))),
rebuilt_values AS (UNPIVOT rebuilt ON COLUMNS(* EXCLUDE (transaction_id, ts))),
changed AS (
    SELECT DISTINCT transaction_id,
           CASE WHEN s.ts IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM rebuilt_values AS r LEFT JOIN stored_values AS s USING (transaction_id, name)
    WHERE r.ts IS DISTINCT FROM s.ts
       OR abs(r.value - s.value) > CASE WHEN regexp_matches(name, 'avg|risk')
                                        THEN 1e-9 * greatest(abs(r.value), abs(s.value))
                                        ELSE 0 END
)
SELECT * FROM rebuilt JOIN changed USING (transaction_id)
