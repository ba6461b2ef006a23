SELECT *
FROM (SELECT match_id, season, kickoff, league, turn, team_1, team_2, goals_1, goals_2, winner FROM valid_matches)
JOIN fill_possession USING (match_id, season)
JOIN fill_match_stats USING (match_id, season)
JOIN fill_formations USING (match_id, season)
JOIN (
    SELECT match_id,
        list(rating ORDER BY slot) FILTER (side = 1) AS players_team_1,
        list(rating ORDER BY slot) FILTER (side = 2) AS players_team_2
    FROM fill_ratings
    GROUP BY match_id
) USING (match_id)
JOIN fill_odds_team_mean USING (match_id, season)
JOIN market_counts USING (match_id, season)
