SELECT match_id, side, found_count,
    players[1] AS player_0, players[2] AS player_1, players[3] AS player_2, players[4] AS player_3,
    players[5] AS player_4, players[6] AS player_5, players[7] AS player_6, players[8] AS player_7,
    players[9] AS player_8, players[10] AS player_9, players[11] AS player_10
FROM lineups
