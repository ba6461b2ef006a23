SELECT match_id, market, NULL::DOUBLE AS line_value, odds, won, profit / 100 AS profit FROM result_bets
UNION ALL
SELECT match_id, market, line_value, odds, won, profit / 100 FROM line_bets
