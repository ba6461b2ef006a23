WITH RECURSIVE opponents AS (
    SELECT season, league, team_1 AS team, team_2 AS opponent FROM valid_matches
    UNION
    SELECT season, league, team_2, team_1 FROM valid_matches
),
reached AS (
    SELECT season, league, team, team AS origin FROM opponents
    UNION
    SELECT season, league, opponent, origin FROM reached JOIN opponents USING (season, league, team)
    WHERE origin < opponent
),
entrants AS (
    SELECT season, league, team, min(origin) AS first_team FROM reached GROUP BY ALL
),
teams AS (
    SELECT season, league, first_team, count(*) AS team_count, min(played) AS min_played, max(played) AS max_played
    FROM entrants
    JOIN (SELECT season, league, team, count(*) AS played FROM team_matches GROUP BY ALL) USING (season, league, team)
    GROUP BY ALL
),
games AS (
    SELECT e.season, e.league, first_team, count(*) AS match_count, count(DISTINCT (team_1, team_2)) AS pairs
    FROM valid_matches m JOIN entrants e ON (m.season, m.league, m.team_1) = (e.season, e.league, e.team)
    GROUP BY ALL
)
SELECT * EXCLUDE (pairs), count(*) OVER (PARTITION BY season, league) AS competition_count,
    team_count * (team_count - 1) - pairs AS missing_pairings, match_count - pairs AS extra_matches,
    CASE WHEN extra_matches > 0 THEN 'irregular' WHEN missing_pairings > 0 THEN 'incomplete' ELSE 'complete' END
        AS schedule_kind
FROM teams JOIN games USING (season, league, first_team)
