SELECT model_name, (cell // 3)::INT AS true_class, (cell % 3)::INT AS predicted_class,
    count(*) FILTER (f.true_class * 3 + f.predicted_class = cell) AS forecasts
FROM (SELECT *, unnest(range(9)) AS cell FROM classified_forecasts WHERE margin_no = 8) f
GROUP BY model_name, cell
