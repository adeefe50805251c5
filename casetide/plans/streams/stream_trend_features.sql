-- The trend features of the reports that came on time.
-- steps: on_time_reports, current_reports, report_panel, averages, growth, features
SELECT * EXCLUDE (release_date, province) FROM features
