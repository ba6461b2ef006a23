SELECT model_name, threshold_no, threshold_no / 10 AS threshold, count(*) AS forecasts,
    count(*) FILTER (abs(pred_1 - pred_2) >= threshold_no / 10) AS picks,
    count(*) FILTER (abs(pred_1 - pred_2) >= threshold_no / 10 AND true_class = if(pred_1 > pred_2, 1, 2)) AS correct,
    correct / greatest(picks, 1) AS accuracy
FROM (SELECT *, unnest(range(7))::INT AS threshold_no FROM complete_forecasts)
GROUP BY model_name, threshold_no
