WITH figures AS (
    SELECT p.match_id, prefix, {
        'id': previous_id,
        'goals': if(previous_side = 1, goals_1, goals_2),
        'possession': if(previous_side = 1, possession_1, possession_2),
        'formation': if(previous_side = 1, team_1_formation, team_2_formation)
    } AS figure
    FROM previous_sides p LEFT JOIN valid_matches m ON m.match_id = previous_id
)
SELECT match_id, p1.id AS previous_id_1, p2.id AS previous_id_2,
    p1.goals AS p1_goals, p1.possession AS p1_possession, p1.formation AS p1_formation,
    p2.goals AS p2_goals, p2.possession AS p2_possession, p2.formation AS p2_formation,
    p3.goals AS p3_goals, p3.possession AS p3_possession, p3.formation AS p3_formation,
    p4.goals AS p4_goals, p4.possession AS p4_possession, p4.formation AS p4_formation
FROM figures PIVOT (first(figure) FOR prefix IN ('p1', 'p2', 'p3', 'p4'))
