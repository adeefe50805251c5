-- The points from each term.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored
SELECT country, date, 40 * ng AS growth_points, 30 * nm AS level_points, 20 * na AS acceleration_points,
       10 * nr AS recency_points,
       CASE if(risk_score IS NULL, NULL, round(greatest(40 * ng, 30 * nm, 20 * na, 10 * nr), 6))
            WHEN round(40 * ng, 6) THEN 'growth'
            WHEN round(30 * nm, 6) THEN 'level'
            WHEN round(20 * na, 6) THEN 'acceleration'
            WHEN round(10 * nr, 6) THEN 'recency' END AS main_driver
FROM scored
