-- The sheet per location.
panel AS (
    SELECT NULL::DATE AS release_date, country, province, date, sum(coalesce(cell, 0))::BIGINT AS confirmed
    FROM sheet_cells
    GROUP BY country, province, date
)
