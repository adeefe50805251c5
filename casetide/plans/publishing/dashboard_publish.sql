-- The newest release's trend, risk and alert days side by side.
-- steps: csv_lines, release_panel, averages, growth, features, scored, alerts
SELECT country, date, release_date, ma_7, ma_14, risk_score, risk_label,
       CASE risk_label WHEN 'Low' THEN '#2ecc71' WHEN 'Medium' THEN '#f39c12' WHEN 'High' THEN '#e74c3c' END AS color,
       coalesce(z_score > 2.5, false) AS is_alert
FROM z_scores
WHERE release_date = (SELECT max(release_date) FROM releases)
