-- Every released count with the history of its changes.
-- steps: csv_lines, release_panel
SELECT country, date, arg_max(confirmed, release_date) AS confirmed, min(release_date) AS first_release,
       max(release_date) FILTER (confirmed IS DISTINCT FROM earlier) AS changed_release,
       (count(*) FILTER (confirmed <> earlier))::INT AS revisions
FROM (SELECT *, lag(confirmed) OVER (PARTITION BY country, date ORDER BY release_date) AS earlier FROM panel)
GROUP BY country, date
