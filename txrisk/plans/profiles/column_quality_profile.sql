WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(tx_amount = 0, 0, tx_amount) AS tx_amount)
          FROM {{typed_transactions}})
),
profiles AS (
    SELECT {n_rows: count(*),
            n_null: count(*) - count(COLUMNS(*)),
            n_nan: count(if(isnan(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL)),
            n_not_positive: count(if(try_cast(COLUMNS(*) AS DOUBLE) <= 0, 1, NULL)),
            n_distinct: count(DISTINCT if(COLUMNS(*) LIKE '%nan', NULL, COLUMNS(*)))}
    FROM texts
)
SELECT column_name, profile.* FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
