WITH trained AS (
    SELECT place, avg(value) AS train_mean, stddev_samp(value) AS deviation,
           min(value) AS lowest, max(value) AS highest
    FROM {{feature_values}}
    WHERE scorable AND in_train
    GROUP BY place
),
live AS (
    SELECT generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM {{valid_messages}}
)
SELECT feature_name, train_mean,
       avg(value) AS live_mean,
       (live_mean - train_mean) / nullif(deviation, 0) AS mean_shift,
       100 * avg((value < lowest OR value > highest)::INT) AS outside_pct
FROM {{feature_names}} LEFT JOIN trained USING (place) LEFT JOIN live USING (place)
GROUP BY feature_name, train_mean, deviation
