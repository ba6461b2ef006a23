SELECT DISTINCT trim(match_id, E' \t\r\n') AS match_id FROM removal_decisions WHERE answer = 't'
