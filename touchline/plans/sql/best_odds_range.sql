WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY market) AS bets FROM result_bets
),
runs AS (
    SELECT market, bets, bets // 5 AS run_length, match_id,
        floor(sum(profit) OVER run * 10 / run_length + 0.5) / 1000 AS mean_profit,
        odds AS band_low, max(odds) OVER run AS band_high
    FROM sized
    WHERE bets >= 10
    WINDOW run AS (
        PARTITION BY market ORDER BY odds, match_id ROWS BETWEEN CURRENT ROW AND bets // 5 - 1 FOLLOWING
    )
    QUALIFY count(*) OVER run = run_length
)
SELECT * EXCLUDE (match_id)
FROM runs
QUALIFY row_number() OVER (PARTITION BY market ORDER BY mean_profit DESC, band_low, match_id) = 1
