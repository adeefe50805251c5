-- The ten nations whose orders score highest.
-- steps: order_panel, averages, growth, features, scored, snapshot
SELECT (row_number() OVER (ORDER BY round(risk_score, 6) DESC, country))::INT AS rank,
       country, risk_score, risk_label, ma_7, growth_rate
FROM snapshot
QUALIFY rank <= 10
