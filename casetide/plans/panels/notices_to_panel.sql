-- Single cases counted per country over one common calendar.
WITH cases AS (
    SELECT DISTINCT notice_id, country, confirmed_at::DATE AS date
    FROM case_notices
    WHERE country <> '' AND confirmed_at IS NOT NULL
),
days AS (
    SELECT country,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM cases))::DATE AS date
    FROM (SELECT DISTINCT country FROM cases)
)
SELECT country, date, count(notice_id) AS new_cases,
       (sum(count(notice_id)) OVER (PARTITION BY country ORDER BY date))::BIGINT AS confirmed
FROM days LEFT JOIN cases USING (country, date)
GROUP BY country, date
