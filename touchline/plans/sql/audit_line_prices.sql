WITH lines AS (
    SELECT match_id, market, u.season, odds, if(market IN ('above', 'handicap_2'), 1, -1) AS direction,
        lag(odds) OVER (PARTITION BY match_id, market ORDER BY line_value) AS lower_odds,
        CASE market WHEN 'handicap_1' THEN bet_1 WHEN 'handicap_2' THEN bet_2 END AS win_odds,
        line_value - if(market = 'handicap_1', -0.5, 0.5) AS beyond_win
    FROM unpivot_markets u JOIN valid_matches USING (match_id)
)
SELECT match_id, market, season, count(*) AS line_count,
    count(*) FILTER (direction * (odds - lower_odds) < 0) AS order_breaks,
    count(*) FILTER (direction * beyond_win * (odds - win_odds) < 0) AS result_breaks
FROM lines
GROUP BY ALL
HAVING order_breaks > 0 OR result_breaks > 0
