SELECT match_id, season,
    len([n FOR n IN names IF starts_with(n, 'bet_handicap')])::INT AS handicap_count,
    len([n FOR n IN names IF starts_with(n, 'bet_above')])::INT AS above_count
FROM (
    SELECT *, coalesce([c.cell_name FOR c IN market_cells IF c.odds > 0 AND NOT isnan(c.odds)], []) AS names
    FROM valid_matches
)
