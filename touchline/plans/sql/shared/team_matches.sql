-- Every clean match from the point of view of each of its two teams.
SELECT match_id, 1 AS side, season, league, kickoff, winner, team_1 AS team, goals_1 AS scored, goals_2 AS conceded
FROM valid_matches
UNION ALL
SELECT match_id, 2, season, league, kickoff, winner, team_2, goals_2, goals_1
FROM valid_matches
