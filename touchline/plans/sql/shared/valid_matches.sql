-- The clean matches, market cells included.
SELECT
    m.match_id, m.season, m.kickoff, coalesce(a.league, m.league) AS league, m.turn,
    m.team_1, m.team_2, m.goals_1, m.goals_2, m.winner,
    TRY_CAST(
        regexp_extract(trim(replace(COLUMNS('^possession_.$'), '%', ''), E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE
    ) AS "\0",
    COLUMNS('^(expected|goal_|goalk|shots|blocked|free|off|throw|foul|red|attack|danger|team_._)'),
    nullif(greatest(round(COLUMNS('^bet_.*$')::VARCHAR::DECIMAL(28, 12), 2), 0), 0)::DOUBLE AS "\0",
    m.market_cells
FROM timed_rows m
LEFT JOIN league_aliases a ON a.old_name = m.league
WHERE m.league IS NOT NULL AND team_1 <> team_2 AND winner = outcome AND kickoff IS NOT NULL
