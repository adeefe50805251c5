-- The report feed as a country panel.
-- steps: valid_reports, current_reports, report_panel
SELECT country, date, confirmed, locations_reporting FROM panel
