WITH earned AS (
    SELECT t.season, t.league, team, block_no, if(scored > conceded, 3, (scored = conceded)::INT) AS points
    FROM team_matches t JOIN round_blocks USING (match_id)
),
positions AS (
    SELECT b.season, b.league, b.block_no, team,
        rank() OVER (PARTITION BY b.season, b.league, b.block_no ORDER BY sum(points) DESC)::INT AS ranking
    FROM (SELECT DISTINCT season, league, block_no FROM round_blocks) b
    JOIN earned e ON e.season = b.season AND e.league = b.league AND e.block_no <= b.block_no
    GROUP BY b.season, b.league, b.block_no, team
)
SELECT match_id, season, league, block_no,
    max(ranking) FILTER (side = 1) AS ranking_team_1, max(ranking) FILTER (side = 2) AS ranking_team_2
FROM round_blocks
JOIN team_matches USING (match_id, season, league)
JOIN positions USING (season, league, block_no, team)
GROUP BY ALL
