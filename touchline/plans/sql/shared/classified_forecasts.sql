-- Every complete forecast with its predicted class at each of the 21 draw margins.
SELECT *, margin_no / 20 AS margin,
    CASE WHEN pred_1 > pred_2 + margin THEN 1 WHEN pred_1 + margin < pred_2 THEN 2 ELSE 0 END AS predicted_class
FROM (SELECT *, unnest(range(21))::INT AS margin_no FROM complete_forecasts)
