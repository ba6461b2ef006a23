WITH named AS (
    SELECT coalesce(a.league, m.league) AS league, season, old_name
    FROM current_rows m LEFT JOIN league_aliases a ON a.old_name = m.league
)
SELECT league, season, count(*) AS match_count, count(old_name) AS renamed_count FROM named GROUP BY ALL
UNION ALL
SELECT league, NULL, count(*), count(old_name) FROM named GROUP BY league
