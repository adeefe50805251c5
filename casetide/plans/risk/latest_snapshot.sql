-- The latest known values of every scored country.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, snapshot
SELECT * EXCLUDE (release_date, province) FROM snapshot
