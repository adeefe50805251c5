-- Each valid report once.
-- steps: valid_reports
SELECT DISTINCT report_id, country, province, report_date, confirmed,
       (published_at::DATE - report_date)::INT AS delay_days, delay_days > 3 AS late
FROM reports
