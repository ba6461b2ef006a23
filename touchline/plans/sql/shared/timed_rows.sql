-- The current rows with their kick-off, null unless it is a real time in one of the two forms.
SELECT
    *,
    CASE
        WHEN regexp_matches(match_date, '^0000|\.0000') THEN NULL
        WHEN regexp_full_match(match_date, '\d\d\.\d\d\.\d{4} \d\d:\d\d')
            THEN try_strptime(match_date, '%d.%m.%Y %H:%M')
        WHEN regexp_full_match(match_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(match_date, '%Y-%m-%d %H:%M:%S')
    END AS kickoff,
    CASE sign(goals_1::BIGINT - goals_2) WHEN 1 THEN 1 WHEN 0 THEN 0 WHEN -1 THEN 2 END AS outcome
FROM current_rows
