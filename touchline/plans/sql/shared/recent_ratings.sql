-- Each side's ratings, and their means over the team's last five matches without and with noise.
SELECT match_id, side, team, list(rating ORDER BY slot) AS players,
    list(plain_mean ORDER BY slot) AS plain_means, list(noisy_mean ORDER BY slot) AS noisy_means
FROM (
    SELECT *, avg(base_rating) OVER recent AS plain_mean, avg(rating) OVER recent AS noisy_mean
    FROM fill_ratings JOIN team_matches USING (match_id, side)
    WINDOW recent AS (PARTITION BY season, league, team, slot ORDER BY kickoff, match_id ROWS 4 PRECEDING)
)
GROUP BY ALL
