WITH stored AS (
    SELECT match_id, season, COLUMNS('^(possession|bet)_'), 0 AS priority FROM current_rows
),
usable AS (
    SELECT match_id, season, fetch_id, 1 AS priority, COLUMNS('^(possession|corner|yellow)_'),
        nullif(greatest(COLUMNS('^bet_.*$'), 0), 0) AS "\0"
    FROM distinct_fetches
),
newest AS (
    SELECT match_id, first(season ORDER BY priority, fetch_id DESC) AS season,
        any_value(COLUMNS('^(possession|bet|corner|yellow)_.*$') ORDER BY priority DESC, fetch_id DESC) AS "\0"
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM usable)
    GROUP BY match_id
)
SELECT n.*, CASE
    WHEN s.match_id IS NULL THEN 'inserted'
    WHEN coalesce(corner_kicks_1, corner_kicks_2, yellow_cards_1, yellow_cards_2) IS NOT NULL
        OR [n.possession_1, n.possession_2] IS DISTINCT FROM [s.possession_1, s.possession_2]
        OR [n.bet_1, n.bet_x, n.bet_2, n.bet_1x, n.bet_12, n.bet_x2]
            IS DISTINCT FROM [s.bet_1, s.bet_x, s.bet_2, s.bet_1x, s.bet_12, s.bet_x2]
        THEN 'updated'
    ELSE 'unchanged'
END AS change_kind
FROM newest n LEFT JOIN stored s ON s.match_id = n.match_id
