WITH stages AS (
    SELECT 'clean' AS stage_name, season, COLUMNS('^bet_') FROM valid_matches
    UNION ALL
    SELECT 'derived', season, COLUMNS('^bet_')
    FROM derive_missing_odds JOIN (SELECT match_id, season FROM valid_matches) USING (match_id)
    UNION ALL
    SELECT 'filled', season, COLUMNS('^bet_') FROM fill_odds_team_mean
)
SELECT season, stage_name, triple, count(*) - count(coalesce(a, b, c)) AS all_null,
    count(*) - count(a) AS first_null, count(*) - count(b) AS second_null, count(*) - count(c) AS third_null
FROM stages UNPIVOT INCLUDE NULLS (
    (a, b, c) FOR triple IN ((bet_1, bet_x, bet_2) AS result, (bet_1x, bet_12, bet_x2) AS double_chance)
)
GROUP BY ALL
