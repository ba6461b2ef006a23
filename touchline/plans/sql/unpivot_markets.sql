SELECT match_id, market, line_value, season, arg_max(price, cell_no) AS odds
FROM (
    SELECT *,
        coalesce(TRY_CAST(regexp_extract(cell_name, '[-+\d.]+') AS DECIMAL(18, 6)), 0)::DOUBLE AS line_value,
        round(TRY_CAST(odds::VARCHAR AS DECIMAL(28, 12)), 2)::DOUBLE AS price
    FROM named_cells
)
WHERE market IS NOT NULL AND price > 0
GROUP BY ALL
