WITH voted AS (
    SELECT league
    FROM result_bets JOIN best_odds_range USING (market)
    WHERE odds BETWEEN band_low AND band_high
    GROUP BY league, market
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY floor(sum(profit) * 10 / count(*) + 0.5), league) <= 3
),
worst AS (
    SELECT league FROM voted GROUP BY league ORDER BY count(*) DESC, league LIMIT 3
),
scoped AS (
    SELECT 'all' AS scope_name, true AS counts, * FROM binned_bets
    UNION ALL
    SELECT 'filtered', league NOT IN (SELECT league FROM worst), * FROM binned_bets
)
SELECT scope_name, season, market, bin_no, bin_low, bin_high,
    count(*) FILTER (counts AND won) AS wins, count(*) FILTER (counts AND NOT won) AS losses,
    coalesce(avg(profit) FILTER (counts) / 100, 0) AS mean_profit, band_low, band_high,
    (SELECT coalesce(string_agg(league, '|' ORDER BY league), '') FROM worst) AS excluded_leagues
FROM scoped LEFT JOIN best_odds_range USING (market)
GROUP BY ALL
