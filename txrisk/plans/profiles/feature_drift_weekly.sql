WITH finite AS (SELECT * FROM {{feature_values}} WHERE value IS NOT NULL),
baselines AS (
    SELECT feature_name, list(value ORDER BY value) AS baseline
    FROM finite WHERE in_train GROUP BY ALL
),
edged AS (
    SELECT *,
           list_sort(list_distinct(
               [baseline[ceil(k * len(baseline) / 10)::BIGINT] FOR k IN range(1, 10)])) AS edges
    FROM baselines
),
bins AS (
    SELECT feature_name, baseline, len(edges) + 1 AS n_bins,
           unnest(list_prepend('-inf'::DOUBLE, edges)) AS above,
           unnest(list_append(edges, 'inf'::DOUBLE)) AS up_to
    FROM edged
),
weeks AS (
    SELECT feature_name, date_trunc('week', ts)::DATE AS week_start, list(value) AS seen
    FROM finite WHERE ts > TIMESTAMP '2022-11-04' GROUP BY ALL
),
shares AS (
    SELECT feature_name, week_start, len(seen) AS n_values,
           (len([x FOR x IN seen IF x > above AND x <= up_to]) + 0.5)
               / (len(seen) + 0.5 * n_bins) AS in_week,
           (len([x FOR x IN baseline IF x > above AND x <= up_to]) + 0.5)
               / (len(baseline) + 0.5 * n_bins) AS in_baseline
    FROM weeks JOIN bins USING (feature_name)
)
SELECT feature_name, week_start, n_values,
       sum((in_week - in_baseline) * ln(in_week / in_baseline)) AS psi
FROM shares
GROUP BY ALL
