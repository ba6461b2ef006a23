-- For each side of a match, the team's previous match and the side that it had there.
SELECT t.match_id, t.side, p.match_id AS previous_id, p.side AS previous_side
FROM team_matches t
ASOF LEFT JOIN (
    SELECT * FROM team_matches QUALIFY match_id = max(match_id) OVER (PARTITION BY team, kickoff)
) p ON p.team = t.team AND p.kickoff < t.kickoff
