-- Scores with infinite growth after a week without cases.
-- steps: sheet_cells, sheet_panel, averages, infinite_growth, features, scored
SELECT country, date, growth_rate, case_acceleration, doubling_time, risk_score, risk_label FROM scored
