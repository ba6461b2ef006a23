-- Every market cell of a clean match, with the market that its name stands for, if any.
SELECT *, CASE
    WHEN regexp_full_match(cell_name, 'bet_above_[+-]?\d+(\.\d+)?(_1)?') THEN 'above'
    WHEN regexp_full_match(cell_name, 'bet_below_[+-]?\d+(\.\d+)?(_2)?') THEN 'below'
    WHEN regexp_full_match(cell_name, 'bet_handicap(-|[+-]?\d+(\.\d+)?)_1') THEN 'handicap_1'
    WHEN regexp_full_match(cell_name, 'bet_handicap(-|[+-]?\d+(\.\d+)?)_2') THEN 'handicap_2'
END AS market
FROM (
    SELECT match_id, season, generate_subscripts(market_cells, 1) AS cell_no, unnest(market_cells, recursive := true)
    FROM valid_matches
)
