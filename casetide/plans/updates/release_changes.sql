-- Counts that differ from the release before.
-- steps: csv_lines, release_panel
WITH newer AS (
    SELECT release_date, country, date, confirmed FROM panel JOIN releases USING (release_date)
    WHERE previous_release IS NOT NULL
),
older AS (
    SELECT r.release_date, country, date, confirmed FROM panel p JOIN releases r ON p.release_date = r.previous_release
)
SELECT release_date, country, date,
       CASE WHEN older.confirmed IS NULL THEN 'added' WHEN newer.confirmed IS NULL THEN 'removed'
            ELSE 'restated' END AS change,
       older.confirmed AS old_confirmed, newer.confirmed AS new_confirmed
FROM older FULL JOIN newer USING (release_date, country, date)
WHERE older.confirmed IS DISTINCT FROM newer.confirmed
