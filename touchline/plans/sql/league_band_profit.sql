SELECT *, row_number() OVER (PARTITION BY market ORDER BY mean_profit, league)::INT AS worst_rank
FROM (
    SELECT league, market, count(*) AS bets, floor(sum(profit) * 10 / count(*) + 0.5) / 1000 AS mean_profit,
        min(odds) AS odds_min, max(odds) AS odds_max
    FROM result_bets
    JOIN (VALUES
        ('1', 102, 166), ('x', 345, 370), ('2', 130, 224), ('1x', 123, 137), ('12', 107, 123), ('x2', 104, 136)
    ) bands (market, low, high) USING (market)
    WHERE cents BETWEEN low AND high
    GROUP BY league, market
    HAVING bets >= 2
)
