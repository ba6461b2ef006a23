WITH bets AS (
    SELECT model_name, season, kickoff::DATE AS match_day, match_id, abs(pred_1 - pred_2) AS confidence,
        round(if(pred_1 > pred_2, bet_1, bet_2) * 100)::HUGEINT AS cents, winner = if(pred_1 > pred_2, 1, 2) AS won
    FROM goal_forecasts JOIN valid_matches USING (match_id)
    WHERE cents IS NOT NULL AND NOT isnan(confidence) AND confidence >= 0.7::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY confidence DESC, pred_1 <= pred_2) = 1
),
dealt AS (
    SELECT *, (row_number() OVER day - 1) // slip_size AS slip_no
    FROM bets, (VALUES (1), (2), (3)) AS sizes(slip_size)
    WINDOW day AS (PARTITION BY model_name, season, match_day, slip_size ORDER BY confidence DESC, match_id)
),
settled AS (
    SELECT model_name, slip_size, season, match_day, bool_and(won) AS all_won,
        if(all_won, (176 * list_reduce(list(cents), lambda a, b: a * b) // (100 ** slip_size)::HUGEINT + 1) // 2, 0)
            - 100 AS gain
    FROM dealt
    GROUP BY model_name, slip_size, season, match_day, slip_no
    HAVING count(*) = slip_size
),
days AS (
    SELECT model_name, slip_size, season, match_day, count(*) AS slips, count(*) FILTER (all_won) AS slips_won,
        sum(gain) / 100 AS profit,
        sum(sum(gain)) OVER (PARTITION BY model_name, slip_size, season ORDER BY match_day) AS cents
    FROM settled
    GROUP BY model_name, slip_size, season, match_day
)
SELECT * EXCLUDE (cents), cents / 100 AS balance,
    (greatest(0, max(cents) OVER (PARTITION BY model_name, slip_size, season ORDER BY match_day)) - cents) / 100
        AS drawdown
FROM days
