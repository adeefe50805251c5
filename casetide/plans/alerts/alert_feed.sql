-- The five strongest alerts of different countries.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
SELECT (row_number() OVER (ORDER BY z_score DESC, country))::INT AS rank, * EXCLUDE (release_date)
FROM (SELECT DISTINCT ON (country) * FROM alerts ORDER BY z_score DESC, date DESC)
QUALIFY rank <= 5
