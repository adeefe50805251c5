-- The sheet per country. Every panel has all three key columns; those it does not use are null.
panel AS (
    SELECT NULL::DATE AS release_date, country, NULL::VARCHAR AS province, date,
           sum(coalesce(cell, 0))::BIGINT AS confirmed
    FROM sheet_cells
    GROUP BY country, date
)
