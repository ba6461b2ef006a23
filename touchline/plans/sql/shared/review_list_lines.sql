SELECT trim(line_text, E' \t\r\n') AS match_id
FROM id_lists
WHERE starts_with(file_name, 'review_') AND match_id <> ''
