SELECT market, least(1000 // cents, 9)::INT AS tenth, count(*) AS bets, count(*) FILTER (won) AS wins,
    avg(1 / odds) AS mean_implied, wins / bets AS win_rate,
    floor(bets * 100 / nullif(wins, 0) + 0.5) / 100 AS break_even_odds
FROM result_bets
GROUP BY market, tenth
