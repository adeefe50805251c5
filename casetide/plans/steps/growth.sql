-- Weekly growth, missing after a week without cases.
growth AS (SELECT *, 100 * (ma_7 / nullif(base, 0) - 1) AS growth_rate FROM averages)
