-- Mean new cases by weekday.
-- steps: sheet_cells, sheet_panel, averages, growth, features
SELECT country, day_of_week, count(*) AS days, count(*) FILTER (daily_new_cases = 0) AS zero_days,
       avg(daily_new_cases) AS mean_new_cases, avg(daily_new_cases) / nullif(max(overall), 0) AS weekday_factor
FROM (SELECT *, avg(daily_new_cases) OVER (PARTITION BY country) AS overall FROM features)
GROUP BY country, day_of_week
