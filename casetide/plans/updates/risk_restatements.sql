-- Labels that differ from the release before.
-- steps: csv_lines, release_panel, averages, growth, features, scored
SELECT n.release_date, n.country, n.date, o.risk_score AS old_score, n.risk_score AS new_score,
       o.risk_label AS old_label, n.risk_label AS new_label, o.confirmed <> n.confirmed AS count_changed
FROM scored n
JOIN releases r ON r.release_date = n.release_date
JOIN scored o ON o.release_date = r.previous_release AND o.country = n.country AND o.date = n.date
WHERE o.risk_label IS DISTINCT FROM n.risk_label
