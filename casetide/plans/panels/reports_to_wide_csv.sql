-- The header and one CSV line per location.
-- steps: valid_reports, current_reports
WITH calendar AS (SELECT list(DISTINCT report_date ORDER BY report_date) AS dates FROM reports),
grid AS (
    SELECT country, province, unnest((SELECT dates FROM calendar)) AS date
    FROM (SELECT DISTINCT country, province FROM reports)
),
cells AS (
    SELECT g.*, last(r.confirmed IGNORE NULLS) OVER (PARTITION BY g.country, g.province ORDER BY g.date) AS cell
    FROM grid g
    LEFT JOIN current_reports r
        ON r.country = g.country AND r.province IS NOT DISTINCT FROM g.province AND r.report_date = g.date
)
SELECT country, province,
       array_to_string([if(regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name)
                        FOR name IN [coalesce(province, ''), country]], ',')
           || string_agg(',' || coalesce(cell::VARCHAR, ''), '' ORDER BY date) AS line_text
FROM cells
GROUP BY country, province
UNION ALL
SELECT NULL, NULL,
       array_to_string(list_concat(['Province/State', 'Country/Region'],
                                   [strftime(day, '%-m/%-d/%y') FOR day IN dates]), ',')
FROM calendar
