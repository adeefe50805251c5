-- Trend and weekly season from three passes of medians, and the days far above both.
-- steps: sheet_cells, sheet_panel, averages, growth, features
WITH RECURSIVE passes AS (
    SELECT country, date, day_of_week, daily_new_cases, ln(1 + daily_new_cases) AS y,
           NULL::DOUBLE AS trend, 0::DOUBLE AS season, 0 AS pass
    FROM features
    UNION ALL
    SELECT * REPLACE (median(y - trend) OVER (PARTITION BY country, day_of_week) AS season, pass + 1 AS pass)
    FROM (
        SELECT * REPLACE (median(y - season) OVER nearby AS trend)
        FROM passes
        WHERE pass < 3
        WINDOW nearby AS (PARTITION BY country ORDER BY date ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
    )
),
parts AS (
    SELECT *, y - trend - season AS remainder, greatest(exp(trend + season) - 1, 0) AS expected_cases
    FROM passes
    WHERE pass = 3
)
SELECT *, round(score, 6) > 2.5 AS is_alert
FROM (
    SELECT country, date, daily_new_cases, trend, season, remainder, expected_cases,
           remainder / greatest(1 / sqrt(1 + expected_cases),
                                1.4826 * median(abs(remainder)) OVER (PARTITION BY country, day_of_week)) AS score
    FROM parts
)
