WITH series AS (
    SELECT model_name, unnest(['true', 'predicted']) AS series_name, unnest([goals_1, pred_1]) AS value
    FROM complete_forecasts
),
smoothed AS (
    SELECT *, unnest(range(41))::INT AS point_no,
        CASE WHEN min(value) OVER whole < max(value) OVER whole
            THEN stddev_samp(value) OVER whole * count(*) OVER whole ** -0.2
        END AS bandwidth
    FROM series
    WINDOW whole AS (PARTITION BY model_name, series_name)
),
points AS (
    SELECT model_name, series_name, point_no, point_no / 4 AS goals_at,
        count(*) FILTER (least(greatest(floor(value * 4 + 0.5), 0), 40) = point_no) AS value_count,
        avg(exp(-0.5 * ((point_no / 4 - value) / bandwidth) ** 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM smoothed
    GROUP BY model_name, series_name, point_no
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM points
