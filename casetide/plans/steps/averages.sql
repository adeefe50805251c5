-- Daily counts of a panel with their averages and lags; "base" is the 7-day average a week earlier.
increases AS (
    SELECT *, confirmed - lag(confirmed) OVER series AS increase, row_number() OVER series AS row_no
    FROM panel
    WINDOW series AS (PARTITION BY release_date, country, province ORDER BY date)
),
daily AS (
    SELECT *, (CASE WHEN increase < 0 THEN 0 ELSE increase END)::DOUBLE AS daily_new_cases FROM increases
),
smoothed AS (
    SELECT *,
           avg(daily_new_cases) OVER (series ROWS 6 PRECEDING) AS ma_7,
           avg(daily_new_cases) OVER (series ROWS 13 PRECEDING) AS ma_14,
           lag(daily_new_cases, 1) OVER series AS lag_1,
           lag(daily_new_cases, 7) OVER series AS lag_7
    FROM daily
    WINDOW series AS (PARTITION BY release_date, country, province ORDER BY date)
),
averages AS (
    SELECT *, lag(ma_7, 7) OVER (PARTITION BY release_date, country, province ORDER BY date) AS base FROM smoothed
)
