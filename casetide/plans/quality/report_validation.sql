-- The invalid reports.
SELECT report_id,
       CASE WHEN coalesce(country, '') = '' THEN 'no_country'
            WHEN report_date IS NULL THEN 'no_date'
            WHEN report_date > published_at::DATE THEN 'future_date'
            WHEN confirmed IS NULL THEN 'no_count'
            WHEN confirmed < 0 THEN 'negative_count' END AS reason,
       count(*) AS deliveries
FROM case_reports
WHERE reason IS NOT NULL
GROUP BY report_id, reason
