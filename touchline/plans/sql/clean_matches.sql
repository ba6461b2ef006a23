SELECT * EXCLUDE (market_cells) FROM valid_matches
