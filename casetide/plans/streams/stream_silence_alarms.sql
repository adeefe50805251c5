-- Every moment after which a location is not heard for more than 96 hours, from all its moments in order.
-- steps: valid_reports
SELECT country, province, published_at AS last_heard_at, published_at + INTERVAL 96 HOURS AS alarm_at,
       lead(published_at) OVER (PARTITION BY country, province ORDER BY published_at) AS resumed_at
FROM (SELECT DISTINCT country, province, published_at FROM reports)
QUALIFY coalesce(resumed_at, max(published_at) OVER ()) > alarm_at
