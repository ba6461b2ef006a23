-- Each re-fetched row once, with NaN read as null.
SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)) AS "\0"
FROM refetched_rows
