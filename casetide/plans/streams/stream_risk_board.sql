-- All countries of the report feed ranked by risk.
-- steps: valid_reports, current_reports, report_panel, averages, growth, features, scored, snapshot
SELECT country, row_number() OVER (ORDER BY round(risk_score, 6) DESC, country) AS rank,
       * EXCLUDE (release_date, country, province)
FROM snapshot
