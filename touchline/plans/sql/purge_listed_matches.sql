WITH listed AS (
    SELECT match_id, count(*) AS line_count, match_id IN (SELECT match_id FROM approved_ids) AS removed
    FROM review_list_lines
    GROUP BY match_id
)
SELECT l.match_id, removed,
    count(DISTINCT row_id) FILTER (removed) AS rows_deleted,
    count(DISTINCT row_id) FILTER (NOT removed) AS rows_left,
    if(removed, 0, line_count) AS lines_left
FROM listed l LEFT JOIN raw_matches r ON trim(r.match_id, E' \t\r\n') = l.match_id
GROUP BY l.match_id, removed, line_count
