-- Hot countries ranked by growth.
-- steps: sheet_cells, sheet_panel, averages, growth, features, hot
SELECT country, row_number() OVER (ORDER BY round(growth_rate, 6) DESC, country) AS rank,
       date, growth_rate, ma_7, doubling_time, streak_days
FROM hot
