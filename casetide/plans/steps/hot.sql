-- The last row of each series whose last three or more rows all show growth at a meaningful level.
counted_back AS (
    SELECT *, row_number() OVER backwards AS age,
           bool_and(coalesce(round(growth_rate, 6) > 20 AND ma_7 > 10, false)) OVER backwards AS in_streak
    FROM features
    WINDOW backwards AS (PARTITION BY country, province ORDER BY date DESC)
),
hot AS (
    SELECT *, (count(*) FILTER (in_streak) OVER (PARTITION BY country, province))::INT AS streak_days
    FROM counted_back
    QUALIFY age = 1 AND streak_days >= 3
)
