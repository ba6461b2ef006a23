SELECT season, cell_name, count(*) AS cell_count FROM named_cells WHERE market IS NULL GROUP BY ALL
