-- Runs of one label.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored
WITH numbered AS (
    SELECT *,
           row_number() OVER series - row_number() OVER (PARTITION BY country, risk_label ORDER BY date) AS period,
           lag(risk_label IGNORE NULLS) OVER series AS earlier_label,
           lead(date) OVER series IS NULL AS is_last
    FROM scored
    WINDOW series AS (PARTITION BY country ORDER BY date)
)
SELECT country, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, risk_label,
       first(earlier_label ORDER BY date) AS previous_label, max(risk_score) AS peak_score,
       bool_or(is_last) AS is_current
FROM numbered
GROUP BY country, risk_label, period
