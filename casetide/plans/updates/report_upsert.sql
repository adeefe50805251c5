-- The current report per location and day.
-- steps: valid_reports, current_reports
SELECT country, province, report_date, confirmed, report_id, published_at FROM current_reports
