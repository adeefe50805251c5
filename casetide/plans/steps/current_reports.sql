-- The report that stands for each location and day.
current_reports AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY country, province, report_date ORDER BY published_at DESC, report_id DESC) = 1
)
