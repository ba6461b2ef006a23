SELECT season, market, bin_no, bin_low, bin_high, count(*) FILTER (won) AS wins,
    count(*) FILTER (NOT won) AS losses, coalesce(avg(profit) / 100, 0) AS mean_profit
FROM binned_bets
GROUP BY ALL
