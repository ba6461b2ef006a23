SELECT * FROM season_list_lines
WHERE match_id NOT IN (SELECT match_id FROM raw_matches WHERE match_date IS NOT NULL)
