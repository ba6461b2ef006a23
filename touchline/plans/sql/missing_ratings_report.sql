SELECT season, side, slot, league, count(*) AS missing_count,
    sum(count(*)) OVER (PARTITION BY season, side, slot)::BIGINT AS slot_missing_count
FROM (SELECT * FROM rating_cells QUALIFY count(given) OVER (PARTITION BY season, side, slot, team, winner) = 0)
GROUP BY season, side, slot, league
