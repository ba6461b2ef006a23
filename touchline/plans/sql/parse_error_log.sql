WITH lines AS (
    SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(body, '\r?\n') AS texts FROM scrape_logs)
),
numbered AS (
    SELECT *, sum(regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ')::INT)
        OVER (PARTITION BY file_name ORDER BY line_no) AS entry_no
    FROM lines
),
entries AS (
    SELECT file_name, entry_no, list(line ORDER BY line_no) AS texts FROM numbered GROUP BY ALL
)
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY entry_no)::INT AS error_no,
    try_strptime(texts[1][1:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
    regexp_extract(texts[1], 'Exception_(\d+)', 1)::INT AS stage,
    trim(regexp_extract_all(texts[1], 'id: (.*?);', 1)[1], E' \t\r\n') AS match_id,
    trim(regexp_extract_all(texts[1], 'id: .*?;(.*?)(\. Error:|$)', 1)[1], E' \t\r\n') AS url,
    trim(array_to_string(texts[2:], E'\n'), E' \t\r\n') AS traceback
FROM entries
WHERE entry_no > 0
    AND regexp_matches(texts[1][27:], '^Exception_\d{1,9} occurr?ed')
    AND starts_with(texts[2], 'Traceback (most recent call last):')
