WITH usual AS (
    SELECT t.season, side, team, if(side = 1, team_1_formation, team_2_formation) AS formation
    FROM team_matches t JOIN valid_matches USING (match_id)
    WHERE formation IS NOT NULL
    GROUP BY t.season, side, team, formation
    QUALIFY row_number() OVER (PARTITION BY t.season, side, team ORDER BY count(*) DESC, formation) = 1
)
SELECT match_id, m.season,
    coalesce(team_1_formation, h.formation) AS team_1_formation,
    coalesce(team_2_formation, a.formation) AS team_2_formation
FROM valid_matches m
LEFT JOIN usual h ON h.season = m.season AND h.side = 1 AND h.team = team_1
LEFT JOIN usual a ON a.season = m.season AND a.side = 2 AND a.team = team_2
