WITH rates AS (
    SELECT model_name, match_id,
        avg(greatest(pred_1, 0)) AS rate_1, avg(greatest(pred_2, 0)) AS rate_2
    FROM goal_forecasts
    WHERE pred_1 <= 20 AND pred_2 <= 20 AND concat(pred_1, pred_2) NOT LIKE '%nan%'
    GROUP BY ALL
),
scores AS (
    SELECT *, pow(rate_1, home) * pow(rate_2, away) * exp(-rate_1 - rate_2)
        / gamma(home + 1) / gamma(away + 1) AS chance
    FROM (
        SELECT *, unnest(range((rate_2 * 3 + 20)::INT)) AS away
        FROM (SELECT *, unnest(range((rate_1 * 3 + 20)::INT)) AS home FROM rates)
    )
)
SELECT model_name, match_id, market, line_value, rate_1, rate_2, odds,
    sum(chance) AS win_probability, 0.88 * odds * sum(chance) AS expected_return, won,
    (if(won, (round(odds * 100)::HUGEINT * 88 + 50) // 100, 0) - 100) / 100 AS profit
FROM scores JOIN settle_bets USING (match_id)
WHERE market NOT LIKE 'handicap%' AND CASE market
    WHEN 'above' THEN home + away > line_value
    WHEN 'below' THEN home + away < line_value
    ELSE contains(market, CASE WHEN home > away THEN '1' WHEN home = away THEN 'x' ELSE '2' END)
END
GROUP BY model_name, match_id, market, line_value, rate_1, rate_2, odds, won
HAVING expected_return > 1
