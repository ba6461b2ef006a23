SELECT season, league, team, count(*) AS played, count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
    sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded, 3 * wins + draws AS points
FROM team_matches
GROUP BY season, league, team
