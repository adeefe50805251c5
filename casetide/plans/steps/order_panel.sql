-- Orders counted per nation over one common calendar.
placed AS (
    SELECT o_orderkey, n_name AS country, o_orderdate::DATE AS date
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL
),
nation_days AS (
    SELECT country,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM placed))::DATE AS date
    FROM (SELECT DISTINCT country FROM placed)
),
panel AS (
    SELECT NULL::DATE AS release_date, country, NULL::VARCHAR AS province, date,
           (sum(count(o_orderkey)) OVER (PARTITION BY country ORDER BY date))::BIGINT AS confirmed
    FROM nation_days LEFT JOIN placed USING (country, date)
    GROUP BY country, date
)
