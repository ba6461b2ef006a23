-- Every price bin of every market and season, with its edges in cents.
SELECT season, market, bin_no::INT AS bin_no, low + bin_no * step AS low_cents, low + (bin_no + 1) * step AS high_cents
FROM (SELECT DISTINCT season, unnest(['1', 'x', '2', '1x', '12', 'x2']) AS market FROM valid_matches)
JOIN (
    SELECT market, low, step, unnest(range(bins)) AS bin_no
    FROM (VALUES
        ('1', 100, 20, 10), ('x', 260, 20, 10), ('2', 100, 20, 10),
        ('1x', 100, 5, 12), ('12', 100, 5, 12), ('x2', 100, 5, 12)
    ) layouts (market, low, step, bins)
) USING (market)
