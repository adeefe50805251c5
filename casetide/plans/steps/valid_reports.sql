-- The deliveries of usable reports.
reports AS (
    SELECT * FROM case_reports WHERE country <> '' AND confirmed >= 0 AND report_date <= published_at::DATE
)
