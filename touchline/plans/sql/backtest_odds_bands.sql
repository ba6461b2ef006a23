WITH choices AS (
    SELECT DISTINCT season, run_percent, market
    FROM valid_matches, unnest([20, 100]) AS p(run_percent), unnest(['1', 'x', '2', '1x', '12', 'x2']) AS m(market)
    WHERE season > (SELECT min(season) FROM valid_matches)
),
past AS (
    SELECT c.*, match_id, league, odds, profit, count(*) OVER (PARTITION BY c) AS past_bets
    FROM choices c JOIN result_bets b ON b.season < c.season AND b.market = c.market
),
runs AS (
    SELECT season, run_percent, market, match_id, odds AS band_low, max(odds) OVER run AS band_high,
        floor(sum(profit) OVER run * 10 / count(*) OVER run + 0.5) / 1000 AS past_mean_profit
    FROM (SELECT *, past_bets * run_percent // 100 AS run_length FROM past)
    WHERE run_length >= 2
    WINDOW run AS (
        PARTITION BY season, run_percent, market ORDER BY odds, match_id
        ROWS BETWEEN CURRENT ROW AND run_length - 1 FOLLOWING
    )
    QUALIFY count(*) OVER run = run_length
),
best AS (
    SELECT * EXCLUDE (match_id) FROM runs
    QUALIFY row_number() OVER (
        PARTITION BY season, run_percent, market ORDER BY past_mean_profit DESC, band_low, match_id
    ) = 1
),
voted AS (
    SELECT season, run_percent, league
    FROM past JOIN best USING (season, run_percent, market)
    WHERE odds BETWEEN band_low AND band_high
    GROUP BY season, run_percent, league, market
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (
        PARTITION BY season, run_percent, market ORDER BY floor(sum(profit) * 10 / count(*) + 0.5), league
    ) <= 3
),
worst AS (
    SELECT season, run_percent, list_sort(list(league ORDER BY votes DESC, league)[:3]) AS names
    FROM (SELECT *, count(*) AS votes FROM voted GROUP BY ALL)
    GROUP BY ALL
)
SELECT c.season, c.run_percent, c.market, coalesce(past_bets, 0) AS past_bets, band_low, band_high, past_mean_profit,
    coalesce(array_to_string(names, '|'), '') AS excluded_leagues,
    count(won) AS bets, count(*) FILTER (won) AS wins, coalesce(sum(profit), 0) / 100 AS total_profit,
    count(won) FILTER (list_contains(names, league) IS NOT TRUE) AS filtered_bets,
    count(*) FILTER (won AND list_contains(names, league) IS NOT TRUE) AS filtered_wins,
    coalesce(sum(profit) FILTER (list_contains(names, league) IS NOT TRUE), 0) / 100 AS filtered_profit
FROM choices c
LEFT JOIN (SELECT DISTINCT season, run_percent, market, past_bets FROM past) USING (season, run_percent, market)
LEFT JOIN best USING (season, run_percent, market)
LEFT JOIN worst USING (season, run_percent)
LEFT JOIN result_bets b ON (b.season, b.market) = (c.season, c.market) AND odds BETWEEN band_low AND band_high
GROUP BY ALL
