-- The deliveries of usable reports that were published before their day closed.
reports AS (
    SELECT * FROM case_reports
    WHERE country <> '' AND confirmed >= 0 AND report_date <= published_at::DATE
      AND published_at < report_date + INTERVAL 4 DAY
)
