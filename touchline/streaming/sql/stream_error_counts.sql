SELECT date_trunc('hour', logged_at) AS hour_start, stage, count(*) AS error_count,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM parse_error_log
WHERE logged_at IS NOT NULL
GROUP BY ALL
