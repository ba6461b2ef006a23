SELECT match_id, season, league, market, odds, round(odds * 100)::BIGINT AS cents,
    contains(market, ['x', '1', '2'][winner + 1]) AS won, if(won, cents - 100, -100) AS profit
FROM valid_matches UNPIVOT (
    odds FOR market IN (bet_1 AS '1', bet_x AS 'x', bet_2 AS '2', bet_1x AS '1x', bet_12 AS '12', bet_x2 AS 'x2')
)
