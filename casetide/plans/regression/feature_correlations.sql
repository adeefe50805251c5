-- Pearson's coefficient for every two columns.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
WITH names AS (
    SELECT * FROM unnest(['lag_1', 'lag_7', 'ma_7', 'ma_14', 'growth_rate', 'case_acceleration', 'doubling_time',
                          'day_of_week', 'label']) WITH ORDINALITY AS listed (name, place)
),
vectors AS (
    SELECT [lag_1, lag_7, ma_7, ma_14, growth_rate, case_acceleration, doubling_time, day_of_week, label] AS v
    FROM complete
)
SELECT a.name AS column_a, b.name AS column_b, count(v) AS row_count,
       CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
            THEN corr(v[a.place], v[b.place]) END AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN vectors ON true
GROUP BY a.name, b.name
