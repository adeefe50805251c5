-- Every location's count carried through every day of its country, and then summed.
country_days AS (
    SELECT country, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS date
    FROM current_reports
    GROUP BY country
),
location_days AS (
    SELECT d.country, d.date, r.report_id,
           last(r.confirmed IGNORE NULLS) OVER (PARTITION BY d.country, l.province ORDER BY d.date) AS confirmed
    FROM country_days d
    JOIN (SELECT DISTINCT country, province FROM current_reports) l ON l.country = d.country
    LEFT JOIN current_reports r
        ON r.country = d.country AND r.province IS NOT DISTINCT FROM l.province AND r.report_date = d.date
),
panel AS (
    SELECT NULL::DATE AS release_date, country, NULL::VARCHAR AS province, date,
           sum(confirmed)::BIGINT AS confirmed, count(report_id) AS locations_reporting
    FROM location_days
    GROUP BY country, date
)
