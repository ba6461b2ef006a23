WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY season, league) AS teams, dense_rank() OVER (ORDER BY season) AS season_no
    FROM (
        SELECT DISTINCT season, league, unnest([team_1, team_2]) AS team
        FROM current_rows SEMI JOIN valid_matches USING (match_id)
    )
),
pairs AS (
    SELECT n.season, o.league AS old_league, n.league AS new_league, o.teams AS old_teams, n.teams AS new_teams,
        count(*) AS shared_teams
    FROM members o JOIN members n ON n.season_no = o.season_no + 1 AND n.team = o.team AND n.league <> o.league
    GROUP BY ALL
)
SELECT p.*,
    NOT EXISTS (SELECT 1 FROM members m WHERE m.season = p.season AND m.league = old_league) AS old_name_ended,
    coalesce(o.league, old_league) = coalesce(n.league, new_league) AS aliased
FROM pairs p
LEFT JOIN league_aliases o ON o.old_name = old_league
LEFT JOIN league_aliases n ON n.old_name = new_league
WHERE shared_teams > least(old_teams, new_teams) / 2
