-- The days far above what the same weekday did in the 6 to 12 weeks before, on the reports that came on time.
-- steps: on_time_reports, current_reports, report_panel, averages, growth, features
WITH stepped AS (
    SELECT country, date, daily_new_cases, ln(1 + greatest(ma_7 + (lag_7 - daily_new_cases) / 7, 0)) AS baseline,
           ln(1 + daily_new_cases) - baseline AS step
    FROM features
), paired AS (
    SELECT today.*, earlier.step AS earlier_step,
           median(earlier.step) OVER (PARTITION BY today.country, today.date) AS season
    FROM (SELECT *, date - 7 * unnest(range(1, 13))::INT AS earlier_date FROM stepped) today
    JOIN stepped earlier ON earlier.country = today.country AND earlier.date = today.earlier_date
), norms AS (
    SELECT country, date, daily_new_cases, greatest(exp(baseline + season) - 1, 0) AS expected_cases,
           count(*)::INT AS weeks, median(abs(earlier_step - season)) AS typical
    FROM paired
    GROUP BY country, date, daily_new_cases, baseline, season
)
SELECT country, date, daily_new_cases, expected_cases, weeks,
       (ln(1 + daily_new_cases) - ln(1 + expected_cases))
           / greatest(1 / sqrt(1 + expected_cases), 1.4826 * typical) AS score
FROM norms
WHERE weeks >= 6 AND round(score, 6) > 4
