-- Features standardised by the training side.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
WITH stacked AS (
    UNPIVOT (SELECT * REPLACE (day_of_week::DOUBLE AS day_of_week) FROM training)
    ON lag_1, lag_7, ma_7, ma_14, growth_rate, case_acceleration, doubling_time, day_of_week
),
scaling AS (
    SELECT name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM stacked
    WHERE split_by_position = 'train'
    GROUP BY name
)
PIVOT (
    SELECT country, date, split_by_position AS split, name, (value - mean) / deviation AS value
    FROM stacked JOIN scaling USING (name)
)
ON name IN (lag_1, lag_7, ma_7, ma_14, growth_rate, case_acceleration, doubling_time, day_of_week)
USING first(value)
