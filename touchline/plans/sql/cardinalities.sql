SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM (
    SELECT column_name, value FROM valid_matches UNPIVOT (value FOR column_name IN (league, team_1, team_2))
    UNION ALL
    SELECT prefix || '_formation', if(previous_side = 1, team_1_formation, team_2_formation)
    FROM previous_sides LEFT JOIN fill_formations f ON f.match_id = previous_id
)
GROUP BY column_name
