-- The complete feature rows.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
SELECT * FROM complete
