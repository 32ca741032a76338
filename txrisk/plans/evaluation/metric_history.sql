WITH last_entries AS (
    SELECT *
    FROM run_metrics
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, metric_name ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT experiment, run_id, metric_name, metric_value,
       make_timestamp(epoch_us(logged_at)) AS logged_at,
       metric_value - lag(metric_value) OVER series AS value_change
FROM last_entries
WINDOW series AS (PARTITION BY experiment, metric_name ORDER BY logged_at, entry_id)
