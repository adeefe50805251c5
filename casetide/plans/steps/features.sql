-- The trend features, without each series' first 8 rows.
features AS (
    SELECT release_date, country, province, date, confirmed, daily_new_cases, ma_7, ma_14, growth_rate,
           nullif(growth_rate - lag(growth_rate) OVER series, 'nan'::DOUBLE) AS case_acceleration,
           ln(2) / ln(1 + (CASE WHEN growth_rate < 0.1 THEN 0.1 ELSE growth_rate END) / 100) AS doubling_time,
           lag_1, lag_7, (isodow(date) - 1)::INT AS day_of_week
    FROM growth
    WINDOW series AS (PARTITION BY release_date, country, province ORDER BY date)
    QUALIFY row_no > 8
)
