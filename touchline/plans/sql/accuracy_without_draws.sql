SELECT model_name, count(*) AS forecasts, count(*) FILTER (predicted_class <> 0) AS picks,
    count(*) FILTER (predicted_class <> 0 AND predicted_class = true_class) AS correct,
    correct / greatest(picks, 1) AS accuracy
FROM classified_forecasts
WHERE margin_no = 8
GROUP BY model_name
