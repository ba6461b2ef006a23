SELECT match_id, side, team,
    plain_means[1] AS player_0_last_5_avg, plain_means[2] AS player_1_last_5_avg,
    plain_means[3] AS player_2_last_5_avg, plain_means[4] AS player_3_last_5_avg,
    plain_means[5] AS player_4_last_5_avg, plain_means[6] AS player_5_last_5_avg,
    plain_means[7] AS player_6_last_5_avg, plain_means[8] AS player_7_last_5_avg,
    plain_means[9] AS player_8_last_5_avg, plain_means[10] AS player_9_last_5_avg,
    plain_means[11] AS player_10_last_5_avg
FROM recent_ratings
