WITH parted AS (
    SELECT match_id, [
        [TRY_CAST(regexp_extract(trim(part, E' \t\r\n'), '^\d{1,9}$') AS INT) FOR part IN string_split(formation, '-')]
        FOR formation IN [p1_formation, p2_formation, p3_formation, p4_formation]
    ] AS formations
    FROM build_model_table
),
named AS (
    SELECT match_id, [
        CASE
            WHEN (len(counts) > 1 AND list_count(counts) = len(counts) AND list_sum(counts) = 10) IS NOT TRUE THEN NULL
            WHEN counts[1] >= 5 THEN 'defensive'
            WHEN counts[1] <= 3 OR counts[-1] >= 3 THEN 'offensive'
            ELSE 'balanced'
        END
        FOR counts IN formations
    ] AS kinds
    FROM parted
)
SELECT match_id, kinds[1] AS p1_group, kinds[2] AS p2_group, kinds[3] AS p3_group, kinds[4] AS p4_group,
    flatten([[if(kind = name, 1, 0) FOR name IN ['offensive', 'defensive', 'balanced']] FOR kind IN kinds]) AS indicators
FROM named
