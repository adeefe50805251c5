-- The trend features of the wide sheet.
-- steps: sheet_cells, sheet_panel, averages, growth, features
SELECT * EXCLUDE (release_date, province) FROM features
