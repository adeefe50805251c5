-- The accepted CSV lines summed per release, country and date.
panel AS (
    SELECT release_date, country, NULL::VARCHAR AS province, date,
           sum(coalesce(try_cast(field AS BIGINT), 0))::BIGINT AS confirmed
    FROM lines JOIN named_fields USING (file_id, release_date, line_no)
    WHERE reason IS NULL AND date IS NOT NULL
    GROUP BY release_date, country, date
),
releases AS (
    SELECT release_date, lag(release_date) OVER (ORDER BY release_date) AS previous_release
    FROM (SELECT DISTINCT release_date FROM wide_csv_lines)
)
