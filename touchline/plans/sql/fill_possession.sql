WITH filled AS (
    SELECT match_id, season,
        coalesce(possession_1, avg(possession_1) OVER (PARTITION BY season, team_1)) AS home,
        coalesce(possession_2, avg(possession_2) OVER (PARTITION BY season, team_2)) AS away
    FROM valid_matches
)
SELECT match_id, season,
    round_even(round(CASE
        WHEN home + away = 0 THEN 50
        ELSE coalesce(100 * home / (home + away), home, 100 - away, 50)
    END, 9), 0)::INT AS possession_1,
    100 - possession_1 AS possession_2
FROM filled
