-- The row stored last for each match, with NaN read as null.
SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)) AS "\0"
FROM raw_matches
QUALIFY row_number() OVER (PARTITION BY raw_matches.match_id ORDER BY raw_matches.row_id DESC) = 1
