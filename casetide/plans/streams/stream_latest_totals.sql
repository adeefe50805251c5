-- The sum of each country's newest location counts.
-- steps: valid_reports
SELECT country, sum(confirmed)::BIGINT AS confirmed, count(*) AS locations, max(report_date) AS latest_date,
       min(report_date) AS oldest_date
FROM (
    SELECT DISTINCT ON (country, province) * FROM reports ORDER BY report_date DESC, published_at DESC, report_id DESC
)
GROUP BY country
