-- The latest non-null value of each column, for series that have a score.
snapshot AS (
    SELECT release_date, country, province,
           last(confirmed ORDER BY date) FILTER (confirmed IS NOT NULL) AS confirmed,
           last(daily_new_cases ORDER BY date) FILTER (daily_new_cases IS NOT NULL) AS daily_new_cases,
           last(ma_7 ORDER BY date) FILTER (ma_7 IS NOT NULL) AS ma_7,
           last(growth_rate ORDER BY date) FILTER (growth_rate IS NOT NULL) AS growth_rate,
           last(risk_score ORDER BY date) FILTER (risk_score IS NOT NULL) AS risk_score,
           last(risk_label ORDER BY date) FILTER (risk_label IS NOT NULL) AS risk_label,
           max(date) FILTER (risk_score IS NOT NULL) AS score_date
    FROM scored
    GROUP BY release_date, country, province
    HAVING count(scored.risk_score) > 0
)
