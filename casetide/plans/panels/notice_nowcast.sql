-- The last 14 days' known cases, scaled by the share of settled cases that came in as fast.
WITH known AS (
    SELECT DISTINCT notice_id, country, DATE '2024-03-31' - confirmed_at::DATE AS age,
           received_at::DATE - confirmed_at::DATE AS delay
    FROM case_notices
    WHERE country <> '' AND confirmed_at::DATE <= DATE '2024-03-31' AND received_at::DATE <= DATE '2024-03-31'
),
ages AS (
    SELECT range AS age, (SELECT avg((delay <= range)::INT) FROM known WHERE known.age >= 30) AS completeness
    FROM range(14)
),
days AS (SELECT * FROM (SELECT DISTINCT country FROM known), ages)
SELECT country, DATE '2024-03-31' - age::INT AS date, count(notice_id) AS known_cases, completeness,
       known_cases / nullif(completeness, 0) AS estimated_cases
FROM days LEFT JOIN known USING (country, age)
GROUP BY country, age, completeness
