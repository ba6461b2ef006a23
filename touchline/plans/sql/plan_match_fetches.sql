WITH pages AS (
    SELECT match_id, min(season) AS season, unnest(map_entries(MAP {
        'stats': 'szczegoly-meczu/statystyki-meczu/0',
        'lineups': 'szczegoly-meczu/sklady',
        'result': 'zestawienie-kursow/kursy-1x2/koniec-meczu',
        'double_chance': 'zestawienie-kursow/podwojna-szansa/koniec-meczu',
        'handicap': 'zestawienie-kursow/handicap-azjat/koniec-meczu',
        'totals': 'zestawienie-kursow/powyzej-ponizej/koniec-meczu'
    })) AS page
    FROM unstored_lines
    GROUP BY match_id
)
SELECT match_id, page.key AS tab, season, 'https://scores.example/mecz/' || match_id || '/#/' || page.value AS url
FROM pages
