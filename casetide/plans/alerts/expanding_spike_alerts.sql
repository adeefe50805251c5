-- Spikes against earlier history.
-- steps: sheet_cells, sheet_panel, averages, growth, features, live_alerts
SELECT * FROM live_alerts
