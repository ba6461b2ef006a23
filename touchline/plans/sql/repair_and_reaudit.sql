SELECT
    season, rule_no,
    count(*) FILTER (was) AS flagged_before,
    count(*) FILTER (was AND NOT still) AS repaired,
    count(*) FILTER (still AND NOT was) AS newly_flagged,
    count(*) FILTER (still) AS flagged_after
FROM (
    SELECT match_id, season, rule_no,
        bool_or(broken AND stage_name = 'before') AS was, bool_or(broken AND stage_name = 'after') AS still
    FROM rule_checks
    GROUP BY ALL
)
GROUP BY ALL
