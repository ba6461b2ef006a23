WITH picks AS (
    SELECT model_name, season, abs(pred_1 - pred_2) AS gap, unnest(range(7))::INT AS threshold_no,
        round(if(pred_1 > pred_2, bet_1, bet_2) * 100) AS cents, winner = if(pred_1 > pred_2, 1, 2) AS won
    FROM goal_forecasts JOIN valid_matches USING (match_id)
)
SELECT model_name, season, threshold_no, count(*) AS bets, count(*) FILTER (won) AS wins,
    sum(if(won, cents - 100, -100)) / 100 AS total_profit, total_profit / bets AS mean_profit
FROM picks
WHERE cents IS NOT NULL AND NOT isnan(gap) AND gap >= threshold_no / 10
GROUP BY model_name, season, threshold_no
