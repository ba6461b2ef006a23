WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY season, league ORDER BY points DESC)::INT AS ranking,
        dense_rank() OVER (ORDER BY season) AS season_no
    FROM team_records
)
SELECT t.* EXCLUDE (season_no), p.league AS previous_league, p.ranking AS previous_ranking
FROM ranked t LEFT JOIN ranked p ON p.team = t.team AND p.season_no = t.season_no - 1
QUALIFY row_number() OVER (PARTITION BY t.season, t.league, t.team ORDER BY p.league <> t.league, p.league) = 1
