-- Live alerts on the reports that came on time.
-- steps: on_time_reports, current_reports, report_panel, averages, growth, features, live_alerts
SELECT country, date, ma_7, baseline_rows, z_score FROM live_alerts
