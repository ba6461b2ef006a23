SELECT league, count(*) AS votes, string_agg(market, ',' ORDER BY market) AS markets,
    row_number() OVER (ORDER BY count(*) DESC, league)::INT AS vote_rank
FROM league_band_profit
WHERE worst_rank <= 3
GROUP BY league
