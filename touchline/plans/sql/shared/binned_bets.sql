-- Every bin with each of its bets; an empty bin has one row without a bet.
SELECT g.season, g.market, bin_no, low_cents / 100 AS bin_low, high_cents / 100 AS bin_high, league, won, profit
FROM season_bins g
LEFT JOIN result_bets b
    ON b.season = g.season AND b.market = g.market AND cents BETWEEN low_cents + sign(bin_no) AND high_cents
