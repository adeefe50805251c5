-- The panel of the newest CSV release.
-- steps: csv_lines, release_panel
SELECT country, date, confirmed FROM panel WHERE release_date = (SELECT max(release_date) FROM releases)
