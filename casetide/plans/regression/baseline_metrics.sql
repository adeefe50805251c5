-- Errors of three simple rules on the held-out rows.
-- steps: sheet_cells, sheet_panel, averages, growth, features, training
SELECT model, count(*) AS test_rows, avg(abs(label - predicted)) AS mae, sqrt(avg((label - predicted) ** 2)) AS rmse,
       CASE WHEN min(label) = max(label) THEN (rmse = 0)::DOUBLE ELSE 1 - rmse ** 2 / var_pop(label) END AS r2,
       format('{:,}', round_even(mae, 0)::BIGINT) AS mae_text, format('{:,}', round_even(rmse, 0)::BIGINT) AS rmse_text,
       format('{:.4f}', r2) AS r2_text
FROM training UNPIVOT (predicted FOR model IN (lag_1, lag_7, ma_7))
WHERE split_by_position = 'test'
GROUP BY model
