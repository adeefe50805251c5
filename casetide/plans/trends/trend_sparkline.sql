-- The last 30 averages in percent of their peak.
-- steps: sheet_cells, sheet_panel, averages, growth, features
SELECT country, date, (row_number() OVER (PARTITION BY country ORDER BY date))::INT AS position, ma_7,
       100 * ma_7 / nullif(max(ma_7) OVER (PARTITION BY country), 0) AS height_pct
FROM (SELECT * FROM features QUALIFY row_number() OVER (PARTITION BY country ORDER BY date DESC) <= 30)
