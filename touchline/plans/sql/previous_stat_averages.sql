WITH sides AS (
    SELECT match_id, 1 AS side, team_1 AS team, kickoff, [
        goals_1, possession_1, goal_chances_1, shots_on_target_1, shots_off_target_1, offsides_1,
        goalkeeper_saves_1, fouls_1, red_cards_1, attacks_1, dangerous_attacks_1
    ] AS figures
    FROM impute_matches
    UNION ALL
    SELECT match_id, 2, team_2, kickoff, [
        goals_2, possession_2, goal_chances_2, shots_on_target_2, shots_off_target_2, offsides_2,
        goalkeeper_saves_2, fouls_2, red_cards_2, attacks_2, dangerous_attacks_2
    ]
    FROM impute_matches
),
histories AS (
    SELECT s.match_id, s.side, s.team, count(h.team) AS history_count,
        list(h.figures ORDER BY h.kickoff DESC, h.match_id DESC)[:5] AS latest
    FROM sides s LEFT JOIN sides h ON h.team = s.team AND h.kickoff < s.kickoff
    GROUP BY ALL
),
averaged AS (
    SELECT *, [
        if(history_count > 0, [list_avg([game[n] FOR game IN latest[:k]]) FOR n IN range(1, 12)], NULL)
        FOR k IN [1, 3, 5]
    ] AS means
    FROM histories
)
SELECT match_id, side, team, history_count,
    means[1] AS avg_previous_1, means[2] AS avg_previous_3, means[3] AS avg_previous_5
FROM averaged
