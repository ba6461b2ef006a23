-- Two rows per clean match, with the list of ratings that the side's lines give.
WITH sides AS (
    SELECT match_id, unnest([1, 2]) AS side,
        unnest([f.team_1_formation, f.team_2_formation]) AS formation,
        unnest([
            [team_1_line_0, team_1_line_1, team_1_line_2, team_1_line_3, team_1_line_4, team_1_line_5],
            [team_2_line_0, team_2_line_1, team_2_line_2, team_2_line_3, team_2_line_4, team_2_line_5]
        ]) AS lines,
        list_bool_and([
            regexp_full_match(trim(part, E' \t\r\n'), '\d{1,9}')
            FOR part IN string_split(f.team_1_formation || '-' || f.team_2_formation, '-')
        ]) AS readable
    FROM valid_matches JOIN fill_formations f USING (match_id)
),
parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(trim(lines[1], E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS goalkeeper,
        [TRY_CAST(part AS INT) FOR part IN string_split(formation, '-')] AS counts,
        [
            [
                TRY_CAST(token AS DOUBLE) FOR token IN string_split(line, '-')
                IF regexp_full_match(trim(token, E' \t\r\n'), '\+?\d+(\.\d+)?')
            ]
            FOR line IN lines[2:]
        ] AS ratings
    FROM sides
)
SELECT match_id, side,
    CASE WHEN readable AND lines[1] IS NOT NULL THEN [coalesce(goalkeeper, 0)] || flatten(list_transform(
        counts,
        lambda n, i: CASE
            WHEN ratings[i] IS NULL THEN list_resize([]::DOUBLE[], n, 0)
            WHEN len(ratings[i]) < n
                THEN ratings[i][:len(ratings[i]) // 2] || [0] || ratings[i][len(ratings[i]) // 2 + 1:]
            ELSE ratings[i]
        END
    )) END AS found,
    len(found)::INT AS found_count,
    list_resize(found, 11, 0) AS players
FROM parsed
