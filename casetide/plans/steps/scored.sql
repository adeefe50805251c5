-- Risk scores, with the terms growth, level, acceleration and recency scaled within each release.
terms AS (
    SELECT *,
           CASE WHEN growth_rate < 0 THEN 0 ELSE growth_rate END AS g,
           ma_7 AS m,
           CASE WHEN case_acceleration < 0 THEN 0 ELSE case_acceleration END AS a,
           1 / (1 + (max(date) OVER (PARTITION BY release_date) - date)) AS r
    FROM features
),
scaled AS (
    SELECT *,
           CASE WHEN max(g) OVER whole = min(g) OVER whole THEN g * 0
                ELSE (g - min(g) OVER whole) / (max(g) OVER whole - min(g) OVER whole) END AS ng,
           CASE WHEN max(m) OVER whole = min(m) OVER whole THEN m * 0
                ELSE (m - min(m) OVER whole) / (max(m) OVER whole - min(m) OVER whole) END AS nm,
           CASE WHEN max(a) OVER whole = min(a) OVER whole THEN a * 0
                ELSE (a - min(a) OVER whole) / (max(a) OVER whole - min(a) OVER whole) END AS na,
           CASE WHEN max(r) OVER whole = min(r) OVER whole THEN r * 0
                ELSE (r - min(r) OVER whole) / (max(r) OVER whole - min(r) OVER whole) END AS nr
    FROM terms
    WINDOW whole AS (PARTITION BY release_date)
),
scored AS (
    SELECT *,
           nullif(100 * (0.4 * ng + 0.3 * nm + 0.2 * na + 0.1 * nr), 'nan'::DOUBLE) AS risk_score,
           CASE WHEN risk_score > 66 THEN 'High' WHEN risk_score > 33 THEN 'Medium'
                WHEN risk_score <= 33 THEN 'Low' END AS risk_label
    FROM scaled
)
