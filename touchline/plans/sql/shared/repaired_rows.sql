-- The audited columns of the store after the re-fetched values have been applied.
SELECT u.*, c.goals_1, c.goals_2, c.team_1_formation, c.team_2_formation, c.team_1_line_1, c.team_2_line_1, c.market_cells
FROM upsert_refetched u LEFT JOIN current_rows c USING (match_id)
