SELECT match_id, season, last_fetch_id, COLUMNS('^(possession|bet|corner|yellow)_')
FROM upsert_refetched
LEFT JOIN (SELECT match_id, max(fetch_id) AS last_fetch_id FROM refetched_rows GROUP BY match_id) USING (match_id)
