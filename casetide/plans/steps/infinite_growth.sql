-- Weekly growth, infinite after a week without cases.
growth AS (
    SELECT *,
           CASE WHEN base = 0 AND ma_7 > 0 THEN 'infinity'::DOUBLE
                ELSE 100 * (ma_7 / nullif(base, 0) - 1) END AS growth_rate
    FROM averages
)
