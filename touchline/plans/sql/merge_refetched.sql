SELECT
    fetch_id, match_id, row_id, fetched_at::TIMESTAMP AS fetched_at, match_date, league, turn,
    team_1, team_2, goals_1, goals_2, winner,
    [expected_goals_1, blocked_shots_1, free_kicks_1, throw_ins_1] AS sparse_stats_1,
    [expected_goals_2, blocked_shots_2, free_kicks_2, throw_ins_2] AS sparse_stats_2,
    COLUMNS('^(goal_|goalk|shots|off|foul|red|attack|danger)'),
    team_1_formation, list_value(*COLUMNS('^team_1_line_')) AS team_1_lines,
    team_2_formation, list_value(*COLUMNS('^team_2_line_')) AS team_2_lines,
    x.season AS season_x, y.season AS season_y,
    x.possession_1 AS possession_1_x, y.possession_1 AS possession_1_y,
    x.possession_2 AS possession_2_x, y.possession_2 AS possession_2_y,
    x.bet_1 AS bet_1_x, y.bet_1 AS bet_1_y, x.bet_x AS bet_x_x, y.bet_x AS bet_x_y,
    x.bet_2 AS bet_2_x, y.bet_2 AS bet_2_y, x.bet_1x AS bet_1x_x, y.bet_1x AS bet_1x_y,
    x.bet_12 AS bet_12_x, y.bet_12 AS bet_12_y, x.bet_x2 AS bet_x2_x, y.bet_x2 AS bet_x2_y,
    corner_kicks_1, corner_kicks_2, yellow_cards_1, yellow_cards_2
FROM current_rows x JOIN distinct_fetches y USING (match_id)
