SELECT match_id, season,
    coalesce(
        COLUMNS('^(goal_|goalk|shots|off|foul|attack|danger).*_1$'),
        median(COLUMNS('^(goal_|goalk|shots|off|foul|attack|danger).*_1$')) OVER (PARTITION BY season, team_1),
        0
    ) AS "\0",
    coalesce(
        COLUMNS('^(goal_|goalk|shots|off|foul|attack|danger).*_2$'),
        median(COLUMNS('^(goal_|goalk|shots|off|foul|attack|danger).*_2$')) OVER (PARTITION BY season, team_2),
        0
    ) AS "\0",
    coalesce(red_cards_1, 0) AS red_cards_1,
    coalesce(red_cards_2, 0) AS red_cards_2
FROM valid_matches
