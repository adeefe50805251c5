-- Live alerts in the 28 days up to each peak.
-- steps: sheet_cells, sheet_panel, averages, growth, features, live_alerts
WITH peaks AS (
    SELECT country, first(date ORDER BY ma_7 DESC, date) AS peak_date, max(ma_7) AS peak_ma_7
    FROM features
    WHERE ma_7 > 0
    GROUP BY country
)
SELECT p.*, count(a.date)::INT AS warning_days, min(a.date) AS first_warning,
       (peak_date - min(a.date))::INT AS lead_days
FROM peaks p LEFT JOIN live_alerts a ON a.country = p.country AND a.date BETWEEN peak_date - 28 AND peak_date
GROUP BY p.country, peak_date, peak_ma_7
