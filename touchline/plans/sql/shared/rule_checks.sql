-- Whether each match breaks each completeness rule, before and after the repair.
WITH stores AS (
    SELECT 'before' AS stage_name, * FROM current_rows
    UNION ALL BY NAME
    SELECT 'after' AS stage_name, * FROM repaired_rows
),
named AS (
    SELECT *, coalesce([c.cell_name FOR c IN market_cells IF NOT isnan(c.odds)], []) AS names FROM stores
)
SELECT stage_name, match_id, season, unnest(range(1, 9))::INT AS rule_no, unnest([
    goals_1 IS NULL OR goals_2 IS NULL,
    possession_1 || possession_2 IS NULL,
    team_1_formation || team_2_formation IS NULL,
    team_1_line_1 || team_2_line_1 IS NULL,
    bet_1 + bet_x + bet_2 IS NULL,
    bet_1x + bet_12 + bet_x2 IS NULL,
    len([n FOR n IN names IF starts_with(n, 'bet_above_')]) < 2
        OR len([n FOR n IN names IF starts_with(n, 'bet_below_')]) < 2,
    len([n FOR n IN names IF starts_with(n, 'bet_handicap')]) < 2
]) AS broken
FROM named
