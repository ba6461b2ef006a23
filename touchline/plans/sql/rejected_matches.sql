SELECT
    match_id, row_id, season,
    CASE
        WHEN coalesce(match_date, league, team_1, team_2) IS NULL THEN 'stub'
        WHEN league IS NULL THEN 'no_league'
        WHEN team_1 IS NULL OR team_2 IS NULL THEN 'no_team'
        WHEN team_1 = team_2 THEN 'same_team'
        WHEN outcome IS NULL OR winner IS NULL THEN 'no_result'
        WHEN outcome <> winner THEN 'winner_disagrees'
        ELSE 'bad_date'
    END AS reason,
    match_date, league, team_1, team_2, goals_1, goals_2, winner
FROM timed_rows ANTI JOIN valid_matches USING (match_id)
