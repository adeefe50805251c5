-- The ten highest current scores.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, snapshot
SELECT rank, printf('%02d', rank) AS rank_text, country,
       round_even(risk_score * 100, 0) / 100 AS risk_score, risk_label,
       round_even(ma_7 * 100, 0) / 100 AS ma_7, round_even(growth_rate * 100, 0) / 100 AS growth_rate,
       CASE risk_label WHEN 'High' THEN '#ff3b5c' WHEN 'Medium' THEN '#ffb700' WHEN 'Low' THEN '#00e676' END AS color,
       ranked.growth_rate > 0 AS rising
FROM (SELECT *, (row_number() OVER (ORDER BY risk_score DESC, country))::INT AS rank FROM snapshot) ranked
WHERE rank <= 10
