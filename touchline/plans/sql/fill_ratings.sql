WITH by_team AS (
    SELECT *, coalesce(given, floor(
        sum(given::DECIMAL(28, 14) * 1000000) OVER alike / count(given) OVER alike + 0.5
    ) / 1000000) AS value
    FROM rating_cells
    WINDOW alike AS (PARTITION BY season, side, slot, team, winner)
),
modes AS (
    SELECT season, side, slot, scored, conceded, value AS usual
    FROM by_team
    WHERE value IS NOT NULL
    GROUP BY season, side, slot, scored, conceded, value
    QUALIFY row_number() OVER (PARTITION BY season, side, slot, scored, conceded ORDER BY count(*) DESC, value) = 1
),
by_score AS (
    SELECT *,
        (('0x' || md5(concat_ws(':', 42, match_id, side, slot))[:15])::BIGINT % 7 - 3) / 10 AS noise,
        CASE WHEN usual IS NOT NULL THEN least(greatest(coalesce(value, usual), 0), 10) END AS plain,
        CASE WHEN usual IS NOT NULL THEN least(greatest(coalesce(value, plain + noise), 0), 10) END AS noisy
    FROM by_team LEFT JOIN modes USING (season, side, slot, scored, conceded)
)
SELECT match_id, side, slot,
    coalesce(plain, median(plain) OVER same_slot) AS base_rating,
    CASE
        WHEN given IS NOT NULL THEN 'given'
        WHEN value IS NOT NULL THEN 'team_mean'
        WHEN usual IS NOT NULL THEN 'score_mode'
        WHEN base_rating IS NOT NULL THEN 'median'
        ELSE 'none'
    END AS filled_by,
    coalesce(noisy, median(noisy) OVER same_slot) AS rating
FROM by_score
WINDOW same_slot AS (PARTITION BY season, side, slot)
