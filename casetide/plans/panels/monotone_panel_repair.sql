-- Isotonic regression by its closed form: a day gets the greatest, over all starts up to it,
-- of the least mean from that start to any end from it on.
-- steps: sheet_cells, sheet_panel
WITH means AS (
    SELECT country, since.date AS start, panel.date,
           avg(panel.confirmed) OVER (PARTITION BY country, since.date ORDER BY panel.date) AS mean
    FROM panel since JOIN panel USING (country)
    WHERE panel.date >= since.date
),
repairs AS (
    SELECT country, date, max(least_mean) AS repaired
    FROM (SELECT *, min(mean) OVER (PARTITION BY country, start ORDER BY date DESC) AS least_mean FROM means)
    GROUP BY country, date
)
SELECT country, date, confirmed, repaired,
       repaired - lag(repaired) OVER (PARTITION BY country ORDER BY date) AS repaired_new_cases
FROM panel JOIN repairs USING (country, date)
