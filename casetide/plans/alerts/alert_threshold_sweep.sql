-- Alerts, episodes and countries at six thresholds.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
WITH thresholds AS (SELECT unnest([15, 20, 25, 30, 35, 40]) AS threshold_tenths),
flagged AS (
    SELECT threshold_tenths, country, date,
           date - lag(date) OVER (PARTITION BY threshold_tenths, country ORDER BY date) AS days_since
    FROM thresholds LEFT JOIN z_scores ON round(z_score, 9) > threshold_tenths / 10
)
SELECT threshold_tenths, count(date) AS alert_days, count(date) FILTER (days_since IS DISTINCT FROM 1) AS episodes,
       count(DISTINCT country) AS countries,
       count(*) FILTER (date = (SELECT max(date) FROM features)) AS current_countries
FROM flagged
GROUP BY threshold_tenths
