-- One row per cell of the wide sheet's rows that name a country.
sheet_cells AS (
    SELECT country, province, cell,
           make_date(2000 + split_part(name, '_', 4)::INT, split_part(name, '_', 2)::INT,
                     split_part(name, '_', 3)::INT) AS date
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^d_')))
    WHERE country <> ''
)
