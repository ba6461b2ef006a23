WITH given AS (
    SELECT match_id, round(COLUMNS('^bet_(.*)$') * 100)::HUGEINT AS "c_\1" FROM valid_matches
),
pairs AS (
    SELECT *,
        coalesce(c_1x, (2 * c_1 * c_x // (c_1 + c_x) + 1) // 2) AS p,
        coalesce(c_12, (2 * c_1 * c_2 // (c_1 + c_2) + 1) // 2) AS q,
        coalesce(c_x2, (2 * c_x * c_2 // (c_x + c_2) + 1) // 2) AS r
    FROM given
)
SELECT match_id,
    coalesce(c_1, (4 * p * q * r // nullif(greatest(q * r + p * r - p * q, 0), 0) + 1) // 2) / 100 AS bet_1,
    coalesce(c_x, (4 * p * q * r // nullif(greatest(q * r + p * q - p * r, 0), 0) + 1) // 2) / 100 AS bet_x,
    coalesce(c_2, (4 * p * q * r // nullif(greatest(p * r + p * q - q * r, 0), 0) + 1) // 2) / 100 AS bet_2,
    p / 100 AS bet_1x, q / 100 AS bet_12, r / 100 AS bet_x2,
    (list_count([bet_1, bet_x, bet_2, p, q, r]) - list_count([c_1, c_x, c_2, c_1x, c_12, c_x2]))::INT AS derived_count
FROM pairs
