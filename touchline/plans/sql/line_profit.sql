SELECT season, market, line_value, count(*) AS bets, count(*) FILTER (profit > 0) AS wins,
    count(*) FILTER (profit = -100) AS losses, avg(profit) / 100 AS mean_profit
FROM line_bets
GROUP BY ALL
