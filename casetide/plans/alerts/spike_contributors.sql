-- The three provinces with most cases in the week of each alert.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, alerts
WITH province_days AS (
    SELECT country, province, date, greatest(total - lag(total) OVER series, 0) AS cases
    FROM (SELECT country, province, date, sum(coalesce(cell, 0)) AS total FROM sheet_cells GROUP BY ALL)
    WINDOW series AS (PARTITION BY country, province ORDER BY date)
),
weeks AS (
    SELECT *, (sum(cases) OVER (PARTITION BY country, province ORDER BY date ROWS 6 PRECEDING))::BIGINT AS week_cases
    FROM province_days
)
SELECT country, date,
       (row_number() OVER (PARTITION BY country, date ORDER BY week_cases DESC, province NULLS FIRST))::INT AS rank,
       province, week_cases, week_cases / sum(week_cases) OVER (PARTITION BY country, date) AS share
FROM weeks SEMI JOIN (SELECT * FROM z_scores WHERE z_score > 2.5) USING (country, date)
WHERE week_cases > 0
QUALIFY rank <= 3
