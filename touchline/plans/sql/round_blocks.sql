SELECT match_id, season, league, turn,
    count(*) FILTER (same_round IS NOT true) OVER (PARTITION BY season, league ORDER BY kickoff, match_id) AS block_no
FROM (
    SELECT *, turn = lag(turn) OVER (PARTITION BY season, league ORDER BY kickoff, match_id) AS same_round
    FROM valid_matches
)
