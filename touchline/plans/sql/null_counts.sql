SELECT season, column_name, count(*) FILTER (missing) AS null_count, count(*) AS match_count
FROM (
    SELECT season, COLUMNS(lambda c: NOT regexp_matches(c, '_id$|^season|^bet_|_line_|^market')) IS NULL
    FROM current_rows
) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (season))))
GROUP BY season, column_name
HAVING null_count > 0
