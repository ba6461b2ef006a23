SELECT count(*) AS total_matches, count(*) FILTER (outcome = 1) AS home_wins,
    count(*) FILTER (outcome = 0) AS draws, count(*) FILTER (outcome = 2) AS away_wins
FROM timed_rows
