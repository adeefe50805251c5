-- The report panel as known before 2024-03-01, beside the present one.
-- steps: valid_reports, current_reports, report_panel
WITH known AS (SELECT * FROM reports WHERE published_at < TIMESTAMP '2024-03-01'),
known_days AS (
    SELECT country, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS date
    FROM known
    GROUP BY country
),
known_counts AS (
    SELECT d.country, d.date, arg_max(k.confirmed, (k.report_date, k.published_at, k.report_id)) AS confirmed
    FROM known_days d JOIN known k ON k.country = d.country AND k.report_date <= d.date
    GROUP BY d.country, k.province, d.date
)
SELECT country, date, sum(k.confirmed)::BIGINT AS confirmed_then, p.confirmed AS confirmed_now,
       confirmed_now - confirmed_then AS difference
FROM known_counts k JOIN panel p USING (country, date)
GROUP BY country, date, p.confirmed
