SELECT *, CASE WHEN goals_1 > goals_2 THEN 1 WHEN goals_1 < goals_2 THEN 2 ELSE 0 END AS true_class
FROM goal_forecasts
WHERE NOT isnan(goals_1 + goals_2 + pred_1 + pred_2)
