-- Scores from the rows up to each date.
then_scaled AS (
    SELECT country, date, growth_rate, risk_score,
           CASE WHEN max(g) OVER known = min(g) OVER known THEN g * 0
                ELSE (g - min(g) OVER known) / (max(g) OVER known - min(g) OVER known) END AS ng,
           CASE WHEN max(m) OVER known = min(m) OVER known THEN m * 0
                ELSE (m - min(m) OVER known) / (max(m) OVER known - min(m) OVER known) END AS nm,
           CASE WHEN max(a) OVER known = min(a) OVER known THEN a * 0
                ELSE (a - min(a) OVER known) / (max(a) OVER known - min(a) OVER known) END AS na
    FROM scored
    WINDOW known AS (ORDER BY date)
),
scored_then AS (
    SELECT *, 100 * (0.4 * ng + 0.3 * nm + 0.2 * na + 0.1) AS risk_score_then,
           CASE WHEN risk_score_then > 66 THEN 'High' WHEN risk_score_then > 33 THEN 'Medium'
                WHEN risk_score_then <= 33 THEN 'Low' END AS risk_label_then
    FROM then_scaled
)
