SELECT season, market, line_value, count(*) AS bets, count(*) FILTER (edge > 0) AS wins,
    count(*) FILTER (edge < 0) AS losses, count(*) FILTER (edge = 0) AS refunds,
    avg(CASE WHEN edge > 0 THEN cents - 100 WHEN edge < 0 THEN -100 ELSE 0 END) / 100 AS mean_profit
FROM (
    SELECT *, if(market IN ('above', 'handicap_1'), 1, -1)
        * if(market IN ('above', 'below'), goals_1 + goals_2 - line_value, goals_1 + line_value - goals_2) AS edge
    FROM line_bets
)
GROUP BY ALL
