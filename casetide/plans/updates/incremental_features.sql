-- The trend features of the whole report feed.
-- steps: valid_reports, current_reports, report_panel, averages, growth, features
SELECT * EXCLUDE (release_date, province) FROM features
