WITH parts AS (
    SELECT transaction_id, place, feature_name, value AS feature_value,
           (SELECT weights FROM model_versions WHERE model_version = 2)[place]
               * (value - avg(value) OVER (PARTITION BY place)) AS contribution
    FROM {{feature_values}}
    WHERE scorable
),
alerts AS (SELECT * FROM {{scored_features}} WHERE model_version = 2 AND flagged = 1)
SELECT transaction_id,
       (row_number() OVER strongest)::INT AS reason_rank,
       feature_name, feature_value, contribution
FROM parts SEMI JOIN alerts USING (transaction_id)
WINDOW strongest AS (PARTITION BY transaction_id ORDER BY contribution DESC, place)
QUALIFY reason_rank <= 3
