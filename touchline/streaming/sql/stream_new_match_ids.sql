SELECT DISTINCT season, match_id FROM unstored_lines
