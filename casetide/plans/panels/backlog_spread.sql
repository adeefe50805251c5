-- Each location's backlogs spread over the pause before them, from the list of its changes, summed to countries.
-- steps: sheet_cells, location_panel
WITH changes AS (
    SELECT country, province, date, confirmed FROM panel
    QUALIFY confirmed IS DISTINCT FROM lag(confirmed) OVER (PARTITION BY country, province ORDER BY date)
), rises AS (
    SELECT country, province, lag(date) OVER series AS since, date AS until,
           date - lag(date) OVER series AS days, confirmed - lag(confirmed) OVER series AS cases
    FROM changes
    WINDOW series AS (PARTITION BY country, province ORDER BY date)
), pauses AS (
    SELECT * FROM rises
    QUALIFY cases / days * (days - 1) > ln(1000)
        AND lag(cases / days) OVER (PARTITION BY country, province ORDER BY until) * (days - 1) > ln(1000)
)
SELECT p.country, p.date, sum(p.confirmed)::BIGINT AS confirmed,
       sum(p.confirmed + coalesce(cases::HUGEINT * (p.date - since) // days, 0))::BIGINT AS spread,
       count(since) AS paused_locations
FROM panel p
LEFT JOIN pauses q
       ON p.country = q.country AND p.province IS NOT DISTINCT FROM q.province AND since < p.date AND p.date < until
GROUP BY p.country, p.date
