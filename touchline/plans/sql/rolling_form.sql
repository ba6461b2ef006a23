SELECT match_id, side, team,
    scored::DOUBLE AS avg_goals_last_1,
    (scored > conceded)::BIGINT AS wins_last_1,
    (scored = conceded)::BIGINT AS draws_last_1,
    (scored < conceded)::BIGINT AS losses_last_1,
    avg(scored) OVER last_3 AS avg_goals_last_3,
    count(*) FILTER (scored > conceded) OVER last_3 AS wins_last_3,
    count(*) FILTER (scored = conceded) OVER last_3 AS draws_last_3,
    count(*) FILTER (scored < conceded) OVER last_3 AS losses_last_3,
    avg(scored) OVER last_5 AS avg_goals_last_5,
    count(*) FILTER (scored > conceded) OVER last_5 AS wins_last_5,
    count(*) FILTER (scored = conceded) OVER last_5 AS draws_last_5,
    count(*) FILTER (scored < conceded) OVER last_5 AS losses_last_5
FROM team_matches
WINDOW
    last_3 AS (PARTITION BY season, team ORDER BY kickoff, match_id ROWS 2 PRECEDING),
    last_5 AS (PARTITION BY season, team ORDER BY kickoff, match_id ROWS 4 PRECEDING)
