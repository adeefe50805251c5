-- The last fifth of the dates held out.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
SELECT country, date, if(date >= cutoff_date, 'test', 'train') AS split, cutoff_date FROM training
