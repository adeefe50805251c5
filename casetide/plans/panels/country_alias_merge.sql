-- Each name's group of spellings, from comparing all pairs of names and of their positions.
-- steps: sheet_cells, sheet_panel
WITH RECURSIVE names AS (
    SELECT country, count(*) AS n_rows, upper(translate(country, ' ' || chr(9) || chr(160), '')) AS form
    FROM confirmed_wide
    WHERE country <> ''
    GROUP BY country
),
positions AS (
    SELECT DISTINCT country, lat, lon
    FROM confirmed_wide
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
),
neighbours AS (
    SELECT DISTINCT a.country, b.country AS other
    FROM positions a JOIN positions b
        ON 2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 150
),
-- The built-in edit distance counts bytes, so the one differing code point is searched for instead.
edits AS (
    SELECT country, other
    FROM (
        SELECT a.country, b.country AS other, a.form AS long, b.form AS short, unnest(range(length(a.form))) AS place
        FROM neighbours JOIN names a USING (country) JOIN names b ON b.country = neighbours.other
    )
    WHERE left(long, place) = left(short, place)
      AND substr(long, place + 2) IN (substr(short, place + 1), substr(short, place + 2))
),
links AS (
    SELECT a.country, b.country AS other FROM names a JOIN names b USING (form)
    UNION SELECT country, other FROM edits
    UNION SELECT other, country FROM edits
),
reached AS (
    SELECT country, country AS other FROM names
    UNION
    SELECT reached.country, links.other FROM reached JOIN links ON links.country = reached.other
),
latest AS (
    SELECT country, n_rows, confirmed FROM panel JOIN names USING (country) WHERE date = (SELECT max(date) FROM panel)
)
SELECT own.country, first(other ORDER BY member.n_rows DESC, other) AS canonical_country, count(*) AS spellings,
       own.confirmed, sum(member.confirmed)::BIGINT AS merged_confirmed
FROM reached JOIN latest own USING (country) JOIN latest member ON member.country = reached.other
GROUP BY own.country, own.confirmed
