WITH repaired AS (
    SELECT m.* EXCLUDE (possession_1, possession_2)
        REPLACE (coalesce(red_cards_1, 0) AS red_cards_1, coalesce(red_cards_2, 0) AS red_cards_2), u.* EXCLUDE (match_id)
    FROM clean_matches m
    JOIN (
        SELECT match_id, COLUMNS('^(corner|yellow)_'), TRY_CAST(
            regexp_extract(trim(replace(COLUMNS('^possession_.$'), '%', ''), E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE
        ) AS "\0"
        FROM upsert_refetched
    ) u USING (match_id)
),
cells AS (
    SELECT match_id, name[:-3] AS stat_name, name[-1]::INT AS whose, value
    FROM repaired UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS('^(poss|expected|goal_|goalk|shots|blocked|free|corner|off|throw|foul|yellow|red|attack|danger)'))
    )
)
SELECT season, league, team, stat_name, count(*) FILTER (whose = side) AS played,
    count(value) FILTER (whose = side) AS known_count,
    avg(value) FILTER (whose = side) AS mean_for, avg(value) FILTER (whose <> side) AS mean_against
FROM team_matches JOIN cells USING (match_id)
GROUP BY ALL
