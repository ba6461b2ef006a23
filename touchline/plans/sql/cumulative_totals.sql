SELECT match_id, side, team,
    sum(scored) OVER so_far::BIGINT AS total_goals_scored,
    sum(conceded) OVER so_far::BIGINT AS total_goals_conceded,
    count(*) FILTER (scored > conceded) OVER so_far AS total_wins,
    count(*) FILTER (scored = conceded) OVER so_far AS total_draws,
    count(*) FILTER (scored < conceded) OVER so_far AS total_losses,
    3 * total_wins + total_draws AS total_points
FROM team_matches
WINDOW so_far AS (PARTITION BY season, league, team ORDER BY kickoff, match_id)
