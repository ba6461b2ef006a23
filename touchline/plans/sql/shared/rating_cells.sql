SELECT * EXCLUDE (players), players[slot + 1] AS given
FROM (SELECT t.*, players, unnest(range(11))::INT AS slot FROM team_matches t JOIN lineups USING (match_id, side))
