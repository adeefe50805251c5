-- Cases per country and day, on time and late.
SELECT country, confirmed_at::DATE AS date,
       count(DISTINCT notice_id) FILTER (received_at::DATE <= confirmed_at::DATE + 3) AS on_time_cases,
       count(DISTINCT notice_id) FILTER (received_at::DATE > confirmed_at::DATE + 3) AS late_cases
FROM case_notices
WHERE country <> '' AND confirmed_at IS NOT NULL
GROUP BY country, date
