SELECT model_name, goals_1, floor(4 * pred_1)::BIGINT AS bin_no, bin_no / 4 AS bin_low, count(*) AS forecasts
FROM complete_forecasts
GROUP BY model_name, goals_1, bin_no
