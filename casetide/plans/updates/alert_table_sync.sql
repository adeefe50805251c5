-- Every alert that any release raised.
-- steps: csv_lines, release_panel, averages, growth, features, scored, alerts
SELECT country, date, arg_max(ma_7, release_date) AS ma_7, arg_max(z_score, release_date) AS z_score,
       min(release_date) AS first_release, max(release_date) AS last_release,
       if(max(release_date) = (SELECT max(r.release_date) FROM releases r), 'active', 'withdrawn') AS status
FROM alerts
GROUP BY country, date
