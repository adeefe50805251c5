-- Baselines after removing spikes pass by pass.
-- steps: sheet_cells, sheet_panel, averages, growth, features
WITH RECURSIVE passes AS (
    SELECT country, 0 AS pass, count(*) AS days, list(ma_7) AS kept FROM features GROUP BY country
    UNION ALL
    SELECT country, pass + 1, days, remaining
    FROM (
        SELECT *, [value FOR value IN kept IF round((value - mean) / deviation, 6) <= 2.5] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(remaining) < len(kept)
)
SELECT country, pass AS rounds, len(kept) AS kept_days, days - len(kept) AS spike_days,
       list_avg(kept) AS baseline_mean, list_stddev_samp(kept) AS baseline_std
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY country)
