-- The score and label of every country and day.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored
SELECT country, date, risk_score, risk_label FROM scored
