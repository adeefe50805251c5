-- The last fifth of the rows held out.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
SELECT country, date, position, split_by_position AS split FROM training
