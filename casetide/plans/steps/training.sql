-- The complete feature rows with both ways of splitting them.
complete AS (
    SELECT country, date, lag_1, lag_7, ma_7, ma_14, growth_rate, case_acceleration, doubling_time, day_of_week,
           daily_new_cases AS label
    FROM features
    WHERE lag_1 + lag_7 + ma_7 + ma_14 + growth_rate + case_acceleration + doubling_time IS NOT NULL
),
test_dates AS (
    SELECT date FROM (SELECT DISTINCT date FROM complete)
    QUALIFY row_number() OVER (ORDER BY date DESC) <= (count(*) OVER () + 4) // 5
),
training AS (
    SELECT *, row_number() OVER (ORDER BY country, date) AS position,
           if(position > count(*) OVER () - (count(*) OVER () + 4) // 5, 'test', 'train') AS split_by_position,
           (SELECT min(date) FROM test_dates) AS cutoff_date
    FROM complete
)
