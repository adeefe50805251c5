-- Every field of the archived CSV lines, and the reason for which each line is rejected, if any.
fields AS (
    SELECT file_id, release_date, line_no, place,
           CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS field
    FROM (
        SELECT *, unnest(raws) AS raw, generate_subscripts(raws, 1) AS place
        FROM (
            SELECT file_id, release_date, line_no,
                   regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raws
            FROM wide_csv_lines
            WHERE regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)+')
        )
    )
),
header_names AS (
    SELECT file_id, release_date, place, field AS name,
           CASE WHEN regexp_full_match(field, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                THEN try_strptime(field[:-3] || '20' || field[-2:], '%m/%d/%Y')::DATE END AS date
    FROM fields
    WHERE line_no = 1
),
good_files AS (
    SELECT file_id, release_date, count(*) AS width
    FROM header_names
    GROUP BY file_id, release_date
    HAVING bool_or(name = 'Country/Region')
       AND bool_and(date IS NOT NULL OR name IN ('Province/State', 'Country/Region', 'Lat', 'Long'))
       AND count(DISTINCT name) = count(*) AND count(DISTINCT date) = count(date)
),
named_fields AS (SELECT * FROM fields LEFT JOIN header_names USING (file_id, release_date, place)),
line_facts AS (
    SELECT file_id, release_date, line_no, count(*) AS field_count,
           max(field) FILTER (name = 'Country/Region') AS country,
           bool_or(date IS NOT NULL AND NOT regexp_full_match(field, '(-?[0-9]{1,15})?')) AS has_bad_count
    FROM named_fields
    GROUP BY file_id, release_date, line_no
),
lines AS (
    SELECT file_id, release_date, line_no, country,
           CASE WHEN width IS NULL THEN 'bad_header'
                WHEN field_count IS DISTINCT FROM width THEN 'malformed'
                WHEN country = '' THEN 'no_country'
                WHEN has_bad_count THEN 'bad_count' END AS reason
    FROM wide_csv_lines
    LEFT JOIN good_files USING (file_id, release_date)
    LEFT JOIN line_facts USING (file_id, release_date, line_no)
    WHERE width IS NULL OR line_no <> 1
)
