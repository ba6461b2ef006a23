WITH slots AS (
    SELECT match_id, side, coalesce(players, list_resize([]::DOUBLE[], 11)) AS players FROM lineups
)
SELECT asked.match_id,
    CASE WHEN v.match_id IS NOT NULL THEN 'found' WHEN c.match_id IS NOT NULL THEN 'rejected'
        ELSE 'unknown' END AS lookup_status,
    c.row_id, c.season,
    if(c.bet_1 >= 0, c.bet_1, NULL) AS bet_1, if(c.bet_x >= 0, c.bet_x, NULL) AS bet_x,
    if(c.bet_2 >= 0, c.bet_2, NULL) AS bet_2, if(c.bet_1x >= 0, c.bet_1x, NULL) AS bet_1x,
    if(c.bet_12 >= 0, c.bet_12, NULL) AS bet_12, if(c.bet_x2 >= 0, c.bet_x2, NULL) AS bet_x2,
    v.kickoff, v.league, v.team_1, v.team_2, v.goals_1, v.goals_2,
    f.team_1_formation, f.team_2_formation,
    home.players AS players_team_1, away.players AS players_team_2
FROM (SELECT DISTINCT match_id FROM review_list_lines) AS asked
LEFT JOIN current_rows c ON c.match_id = asked.match_id
LEFT JOIN valid_matches v ON v.match_id = asked.match_id
LEFT JOIN fill_formations f ON f.match_id = asked.match_id
LEFT JOIN slots home ON home.match_id = asked.match_id AND home.side = 1
LEFT JOIN slots away ON away.match_id = asked.match_id AND away.side = 2
