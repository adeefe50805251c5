-- The wide sheet as a country panel.
-- steps: sheet_cells, sheet_panel
SELECT country, date, confirmed FROM panel
