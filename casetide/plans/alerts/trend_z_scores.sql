-- Z-scores over the whole history.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
SELECT country, date, ma_7, mean_ma_7, std_ma_7, z_score FROM z_scores
