-- The size of each preparation stage.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
SELECT 'panel' AS stage, count(DISTINCT country) AS countries, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM panel
UNION ALL SELECT 'features', count(DISTINCT country), count(*), min(date), max(date) FROM features
UNION ALL SELECT 'training', count(DISTINCT country), count(*), min(date), max(date) FROM training
