-- Complete rows paired with the counts 7 to 14 days later.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
SELECT t.country, t.date, (f.date - t.date)::INT AS horizon, f.date AS target_date, f.daily_new_cases AS target,
       CASE WHEN f.date < cutoff_date THEN 'train' WHEN t.date >= cutoff_date THEN 'test' ELSE 'gap' END AS split
FROM training t JOIN features f ON f.country = t.country AND f.date BETWEEN t.date + 7 AND t.date + 14
