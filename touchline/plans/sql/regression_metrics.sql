WITH sides AS (
    SELECT model_name, count(*) AS forecasts, avg(abs(pred - goals)) AS mae, avg((pred - goals) ** 2) AS mse,
        if(min(goals) = max(goals), (mse = 0)::INT, 1 - mse / var_pop(goals)) AS r2
    FROM complete_forecasts UNPIVOT ((goals, pred) FOR side IN ((goals_1, pred_1), (goals_2, pred_2)))
    GROUP BY model_name, side
)
SELECT model_name, forecasts, avg(mae) AS mae, avg(mse) AS mse, sqrt(avg(mse)) AS rmse, avg(r2) AS r2
FROM sides
GROUP BY ALL
