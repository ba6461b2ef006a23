SELECT o.*, round(odds * 100)::BIGINT AS cents, goals_1, goals_2,
    CASE market
        WHEN 'above' THEN goals_1 + goals_2 > line_value
        WHEN 'below' THEN goals_1 + goals_2 < line_value
        WHEN 'handicap_1' THEN goals_1 + line_value > goals_2
        ELSE goals_2 + line_value > goals_1
    END AS won,
    if(won, cents - 100, -100) AS profit
FROM unpivot_markets o JOIN valid_matches USING (match_id)
