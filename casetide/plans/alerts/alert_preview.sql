-- The first five alerts.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
SELECT (row_number() OVER (ORDER BY country, date))::INT AS position, * EXCLUDE (release_date)
FROM alerts
QUALIFY position <= 5
