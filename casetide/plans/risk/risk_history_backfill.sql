-- Scores from the rows up to each date, beside those from all rows.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, scored_then
SELECT country, date, risk_score_then, risk_label_then, risk_score AS risk_score_now FROM scored_then
