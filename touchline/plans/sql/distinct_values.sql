SELECT column_name, value_text, count(*) AS match_count
FROM current_rows UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (league, team_1_formation, team_2_formation))
GROUP BY ALL
