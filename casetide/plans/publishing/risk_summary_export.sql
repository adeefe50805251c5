-- The summary's counts beside each entry of its top ten.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, snapshot, alerts
WITH counts AS (
    SELECT count(*) AS total_countries,
           count(*) FILTER (risk_label = 'High') AS high_risk_count,
           count(*) FILTER (risk_label = 'Medium') AS medium_risk_count,
           count(*) FILTER (risk_label = 'Low') AS low_risk_count,
           (SELECT count(*) FROM alerts) AS total_alerts
    FROM snapshot
),
ranked AS (SELECT *, (row_number() OVER (ORDER BY risk_score DESC, country))::INT AS rank FROM snapshot)
SELECT rank, country, round_even(risk_score * 100, 0) / 100 AS risk_score, risk_label,
       round_even(ma_7 * 100, 0) / 100 AS ma_7, round_even(growth_rate * 100, 0) / 100 AS growth_rate, counts.*
FROM counts LEFT JOIN ranked ON rank <= 10
