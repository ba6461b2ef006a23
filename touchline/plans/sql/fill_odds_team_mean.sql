WITH by_home_team AS (
    SELECT match_id, season, team_2,
        coalesce(COLUMNS('^bet_.*$'), avg(COLUMNS('^bet_.*$')) OVER (PARTITION BY season, team_1)) AS "\0"
    FROM derive_missing_odds JOIN (SELECT match_id, season, team_1, team_2 FROM valid_matches) USING (match_id)
)
SELECT match_id, season,
    coalesce(COLUMNS('^bet_.*$'), avg(COLUMNS('^bet_.*$')) OVER (PARTITION BY season, team_2)) AS "\0"
FROM by_home_team
