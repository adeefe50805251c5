-- Runs of full hours at which at least two and at least half of a country's locations are silent.
-- Every location is looked up at every hour.
-- steps: valid_reports
WITH heard AS (
    SELECT country, published_at,
           lead(published_at) OVER (PARTITION BY country, province ORDER BY published_at) AS next_at,
           max(published_at) OVER () AS end_of_feed
    FROM (SELECT DISTINCT country, province, published_at FROM reports)
),
hours AS (
    SELECT country, hour, count(*) AS known,
           count(*) FILTER (least(hour, end_of_feed) > published_at + INTERVAL 96 HOURS) AS silent,
           silent >= 2 AND 2 * silent >= known AS is_out
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', published_at) + INTERVAL 1 HOUR,
                                         coalesce(next_at, end_of_feed + INTERVAL 1 HOUR), INTERVAL 1 HOUR)) AS hour
        FROM heard
    )
    GROUP BY country, hour
),
out_hours AS (
    SELECT *, min(hour) FILTER (NOT is_out) OVER (PARTITION BY country ORDER BY hour DESC) AS ended_at
    FROM hours
    QUALIFY is_out
)
SELECT country, min(hour) AS started_at, ended_at, max(silent) AS most_silent, max(known) AS locations
FROM out_hours
GROUP BY country, ended_at
