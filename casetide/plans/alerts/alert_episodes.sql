-- Runs of consecutive alert days.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
WITH flagged AS (
    SELECT *, date - (row_number() OVER (PARTITION BY country ORDER BY date))::INT AS episode
    FROM (SELECT *, max(date) OVER (PARTITION BY country) AS last_date FROM z_scores)
    WHERE z_score > 2.5
)
SELECT country, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS alert_days,
       first(date ORDER BY ma_7 DESC, date) AS peak_date, max(ma_7) AS peak_ma_7, max(z_score) AS peak_z,
       sum(daily_new_cases)::BIGINT AS new_cases, max(date) = max(last_date) AS ongoing
FROM flagged
GROUP BY country, episode
