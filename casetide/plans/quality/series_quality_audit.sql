-- Flaws of each country in the wide sheet.
-- steps: sheet_cells, sheet_panel, averages
WITH listed AS (
    SELECT country, count(*) AS sheet_rows, count(*) - count(DISTINCT [province]) AS surplus_rows,
           translate(regexp_replace(country, '[ \t\x{A0}]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM confirmed_wide
    WHERE country <> ''
    GROUP BY country
),
blanks AS (SELECT country, count(*) - count(cell) AS blank_cells FROM sheet_cells GROUP BY country),
drops AS (
    SELECT country, count(*) FILTER (increase < 0) AS falls,
           coalesce(-sum(increase) FILTER (increase < 0), 0)::BIGINT AS cases_taken_back
    FROM increases
    GROUP BY country
),
stalled AS (
    SELECT country, row_no - row_number() OVER (PARTITION BY country ORDER BY date) AS stall
    FROM increases
    WHERE increase = 0
),
stalls AS (
    SELECT country, max(days) AS days FROM (SELECT country, count(*) AS days FROM stalled GROUP BY country, stall)
    GROUP BY country
)
SELECT country, sheet_rows, surplus_rows, blank_cells, falls, cases_taken_back, coalesce(days, 0) AS longest_stall,
       count(*) OVER (PARTITION BY plain) - 1 AS similar_names
FROM listed JOIN blanks USING (country) JOIN drops USING (country) LEFT JOIN stalls USING (country)
