SELECT *
FROM (SELECT match_id, season, kickoff, league, turn, team_1, team_2, winner, COLUMNS('^bet_') FROM impute_matches)
JOIN (
    SELECT match_id, COLUMNS(* EXCLUDE (match_id, side)) AS "\0_team_1" FROM side_figures WHERE side = 1
) USING (match_id)
JOIN (
    SELECT match_id, COLUMNS(* EXCLUDE (match_id, side)) AS "\0_team_2" FROM side_figures WHERE side = 2
) USING (match_id)
