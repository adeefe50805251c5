-- Runs of expected days without a report.
-- steps: valid_reports
WITH expected AS (
    SELECT country, province,
           unnest(generate_series(min(report_date), (SELECT max(report_date) FROM reports), INTERVAL 1 DAY))::DATE
               AS date
    FROM reports
    GROUP BY country, province
),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY country, province ORDER BY date))::INT AS gap
    FROM (SELECT * FROM expected EXCEPT SELECT country, province, report_date FROM reports)
)
SELECT country, province, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days,
       max(date) = (SELECT max(report_date) FROM reports) AS ongoing
FROM missing
GROUP BY country, province, gap
