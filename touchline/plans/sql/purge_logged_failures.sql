SELECT row_id, r.match_id, season, count(e.match_id) AS open_errors
FROM (SELECT DISTINCT row_id, match_id, season, trim(match_id, E' \t\r\n') AS id FROM raw_matches) r
LEFT JOIN parse_error_log e ON e.match_id = r.id
GROUP BY row_id, r.match_id, season, id
HAVING open_errors = 0 OR id NOT IN (SELECT match_id FROM approved_ids)
