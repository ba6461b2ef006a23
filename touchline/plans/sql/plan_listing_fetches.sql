WITH links AS (
    SELECT DISTINCT unnest(CASE WHEN json_valid(body) THEN body ->> '$.football[0].links[*]' END) AS link
    FROM league_catalogs
),
pages AS (
    SELECT link, string_split(link, '/') AS pieces,
        unnest(['2020-2021', '2021-2022', '2022-2023', '2023-2024']) AS season
    FROM links
    WHERE link IS NOT NULL
)
SELECT link || '-' || season || '/wyniki/' AS url, season, pieces[-2] AS country, pieces[-1] AS league_slug,
    league_slug || '-' || season || '_wyniki.txt' AS file_name
FROM pages
