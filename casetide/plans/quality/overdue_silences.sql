-- The silences that outlast 1.5 times the location's usual one, or the 96 hours where it has no such habit.
-- steps: valid_reports
WITH silences AS (
    SELECT country, province, published_at AS last_heard_at, published_at + INTERVAL 96 HOURS AS alarm_at,
           lead(published_at) OVER (PARTITION BY country, province ORDER BY published_at) AS resumed_at,
           max(published_at) OVER () AS end_of_feed
    FROM (SELECT DISTINCT country, province, published_at FROM reports)
    QUALIFY coalesce(resumed_at, end_of_feed) > alarm_at
), habits AS (
    SELECT own.*, (
        SELECT median(date_diff('microsecond', earlier.last_heard_at, earlier.resumed_at) // 1000000)
        FROM silences earlier
        WHERE earlier.country = own.country AND earlier.province IS NOT DISTINCT FROM own.province
          AND own.last_heard_at::DATE - earlier.last_heard_at::DATE BETWEEN 1 AND 56
        HAVING count(*) >= 3
    ) AS usual_seconds
    FROM silences own
)
SELECT country, province, last_heard_at, alarm_at, resumed_at, usual_seconds / 3600 AS usual_hours,
       greatest(alarm_at, last_heard_at + to_seconds(ceil(1.5 * usual_seconds)::BIGINT)) AS overdue_at
FROM habits
WHERE coalesce(resumed_at, end_of_feed) > overdue_at
