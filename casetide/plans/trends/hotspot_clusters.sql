-- Hot locations connected by chains of at most 150 km, from the distances of all pairs.
-- steps: sheet_cells, location_panel, averages, growth, features, hot
WITH RECURSIVE positions AS (
    SELECT country, province, lat, lon
    FROM confirmed_wide
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
    QUALIFY row_number() OVER (PARTITION BY country, province ORDER BY lat, lon) = 1
),
places AS (
    SELECT p.*, h.ma_7, row_number() OVER (ORDER BY p.country, p.province NULLS FIRST) AS id
    FROM hot h JOIN positions p ON p.country = h.country AND p.province IS NOT DISTINCT FROM h.province
),
links AS (
    SELECT a.id, b.id AS other
    FROM places a JOIN places b
        ON 2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 150
),
reached AS (
    SELECT id, id AS other FROM places
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
clusters AS (
    SELECT reached.id, min(other) AS first, count(*) AS cluster_size, sum(ma_7) AS cluster_ma_7
    FROM reached JOIN places ON places.id = reached.other
    GROUP BY reached.id
)
SELECT p.country, p.province, f.country AS cluster_country, f.province AS cluster_province, cluster_size, cluster_ma_7
FROM clusters c JOIN places p ON p.id = c.id JOIN places f ON f.id = c.first
