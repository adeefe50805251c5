-- The published alerts.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
SELECT * EXCLUDE (release_date) FROM alerts
