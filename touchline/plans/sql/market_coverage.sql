SELECT season, count(*) AS match_count,
    sum(handicap_count)::BIGINT AS handicap_cells, sum(above_count)::BIGINT AS above_cells,
    count(*) FILTER (handicap_count < 3) AS few_handicap, count(*) FILTER (above_count < 3) AS few_above
FROM market_counts
GROUP BY season
