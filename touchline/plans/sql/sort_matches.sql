SELECT match_id, league, kickoff, row_number() OVER (ORDER BY league NULLS LAST, kickoff NULLS LAST, match_id) AS sort_no
FROM timed_rows
