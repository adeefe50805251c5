-- A summary of every release.
-- steps: csv_lines, release_panel, averages, growth, features, scored, snapshot, alerts
SELECT release_date,
       (SELECT count(*) - count(reason) FROM lines l WHERE l.release_date = r.release_date) AS accepted_lines,
       (SELECT count(reason) FROM lines l WHERE l.release_date = r.release_date) AS rejected_lines,
       (SELECT max(date) FROM panel p WHERE p.release_date = r.release_date) AS latest_date,
       (SELECT count(*) FROM snapshot s WHERE s.release_date = r.release_date) AS total_countries,
       (SELECT count(*) FROM snapshot s WHERE s.release_date = r.release_date AND risk_label = 'High')
           AS high_risk_count,
       (SELECT count(*) FROM snapshot s WHERE s.release_date = r.release_date AND risk_label = 'Medium')
           AS medium_risk_count,
       (SELECT count(*) FROM snapshot s WHERE s.release_date = r.release_date AND risk_label = 'Low')
           AS low_risk_count,
       (SELECT count(*) FROM alerts a WHERE a.release_date = r.release_date) AS total_alerts
FROM releases r
