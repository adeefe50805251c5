-- Locations ranked within their countries.
-- steps: sheet_cells, location_panel, averages, growth, features, scored, snapshot
SELECT country, province,
       row_number() OVER (PARTITION BY country ORDER BY round(risk_score, 6) DESC, province NULLS FIRST)
           AS rank_in_country,
       ma_7, growth_rate, risk_score, risk_label, score_date
FROM snapshot
