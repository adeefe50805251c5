-- Worldwide totals by day.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
SELECT date, count(*) AS countries, sum(confirmed)::BIGINT AS confirmed, sum(daily_new_cases) AS daily_new_cases,
       sum(ma_7) AS ma_7, sum(ma_14) AS ma_14,
       count(*) FILTER (risk_label = 'High') AS high_risk_count,
       count(*) FILTER (risk_label = 'Medium') AS medium_risk_count,
       count(*) FILTER (risk_label = 'Low') AS low_risk_count,
       count(*) FILTER (risk_label IS NULL) AS unscored_count,
       count(*) FILTER (z_score > 2.5) AS alerts
FROM z_scores
GROUP BY date
