SELECT model_name, margin_no, margin, count(*) FILTER (predicted_class = true_class) AS correct,
    correct / count(*) AS accuracy,
    row_number() OVER (PARTITION BY model_name ORDER BY correct DESC, margin) = 1 AS is_best
FROM classified_forecasts
GROUP BY model_name, margin_no, margin
