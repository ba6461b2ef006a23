SELECT file_name[10:13] || '-' || file_name[15:18] AS season, trim(line_text, E' \t\r\n') AS match_id
FROM id_lists
WHERE regexp_full_match(file_name, 'football_\d{4}_\d{4}_ids\.csv') AND match_id <> ''
