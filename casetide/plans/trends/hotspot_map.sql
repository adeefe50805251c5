-- A marker for every scored country.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, snapshot
WITH markers AS (
    SELECT country, lat, lon
    FROM confirmed_wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^d_')))
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY strptime(name, 'd_%m_%d_%y') DESC, coalesce(cell, 0) DESC, lat, lon) = 1
)
SELECT country, lat, lon, risk_score, risk_label, ma_7,
       CASE risk_label WHEN 'High' THEN '#ff3b5c' WHEN 'Medium' THEN '#ffb700' WHEN 'Low' THEN '#00e676' END AS color
FROM snapshot LEFT JOIN markers USING (country)
