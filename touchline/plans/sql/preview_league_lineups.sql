SELECT match_id, row_number() OVER (ORDER BY kickoff, match_id)::INT AS sort_no, kickoff, COLUMNS('^team_1')
FROM valid_matches
WHERE league = 'Crown League'
QUALIFY sort_no <= 5
