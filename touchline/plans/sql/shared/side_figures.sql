-- The ten columns that describe one side of a match once it has been played.
SELECT match_id, side,
    if(side = 1, goals_1, goals_2) AS goals,
    if(side = 1, possession_1, possession_2) AS possession,
    if(
        side = 1,
        [goal_chances_1, shots_on_target_1, shots_off_target_1, offsides_1, goalkeeper_saves_1,
            fouls_1, red_cards_1, attacks_1, dangerous_attacks_1],
        [goal_chances_2, shots_on_target_2, shots_off_target_2, offsides_2, goalkeeper_saves_2,
            fouls_2, red_cards_2, attacks_2, dangerous_attacks_2]
    ) AS stats,
    if(side = 1, team_1_formation, team_2_formation) AS formation,
    players,
    noisy_means AS players_last_5_avg,
    [total_goals_scored, total_goals_conceded, total_wins, total_draws, total_losses, total_points] AS totals,
    avg_goals_last_5,
    [wins_last_5, draws_last_5, losses_last_5] AS results_last_5,
    if(side = 1, ranking_team_1, ranking_team_2) AS ranking
FROM recent_ratings
JOIN cumulative_totals USING (match_id, side)
JOIN rolling_form USING (match_id, side)
JOIN impute_matches USING (match_id)
JOIN league_rankings USING (match_id)
