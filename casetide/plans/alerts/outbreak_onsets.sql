-- Days with cases after 13 days without any.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored
WITH courses AS (
    SELECT country, date,
           (sum(daily_new_cases) OVER (series ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING))::BIGINT AS first_week_cases
    FROM averages
    WINDOW series AS (PARTITION BY country ORDER BY date)
    QUALIFY row_no > 8 AND daily_new_cases > 0
        AND sum(daily_new_cases) OVER (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) = 0
)
SELECT country, date,
       (SELECT c.date - max(s.date) - 1 FROM scored s
        WHERE s.country = c.country AND s.date < c.date AND s.daily_new_cases > 0)::INT AS quiet_days,
       first_week_cases,
       (SELECT min(s.date) FROM scored s
        WHERE s.country = c.country AND s.date >= c.date AND s.risk_score IS NOT NULL) AS first_scored
FROM courses c
