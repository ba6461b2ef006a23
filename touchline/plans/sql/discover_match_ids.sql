SELECT season, match_id, 'football_' || replace(season, '-', '_') || '_ids.csv' AS list_name, count(*) AS occurrences
FROM (
    SELECT regexp_extract(file_name, '\d{4}-\d{4}') AS season,
        unnest(regexp_extract_all(html, '<div id="g_1_(.*?)"', 1)) AS match_id
    FROM listing_pages
)
WHERE season <> ''
GROUP BY season, match_id
