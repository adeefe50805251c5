-- Warnings against later spikes, with the areas under the curve from the rank sums of the positive trials.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, scored_then, live_alerts
WITH horizons AS (SELECT range::INT AS horizon FROM range(7, 15)),
trial AS (
    SELECT horizon, round(risk_score_then, 6) AS score, round(growth_rate, 6) AS growth,
           risk_label_then <> 'Low' AS warned,
           EXISTS (FROM live_alerts a WHERE a.country = s.country AND a.date - s.date BETWEEN 1 AND horizon) AS positive
    FROM scored_then s, horizons
    WHERE risk_score_then IS NOT NULL
      AND NOT EXISTS (FROM live_alerts a WHERE a.country = s.country AND a.date = s.date)
      AND EXISTS (FROM features f WHERE f.country = s.country AND f.date = s.date + horizon)
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY horizon ORDER BY score)
               + (count(*) OVER (PARTITION BY horizon, score) - 1) / 2 AS score_rank,
           rank() OVER (PARTITION BY horizon ORDER BY growth)
               + (count(*) OVER (PARTITION BY horizon, growth) - 1) / 2 AS growth_rank
    FROM trial
)
SELECT horizon, count(positive) AS trials, count(*) FILTER (positive) AS positives,
       count(*) FILTER (warned) AS warnings, count(*) FILTER (positive AND warned) AS hits,
       hits / nullif(warnings, 0) AS warning_precision, hits / nullif(positives, 0) AS warning_recall,
       (avg(score_rank) FILTER (positive) - (positives + 1) / 2) / nullif(trials - positives, 0) AS score_auc,
       (avg(growth_rank) FILTER (positive) - (positives + 1) / 2) / nullif(trials - positives, 0) AS growth_auc
FROM horizons LEFT JOIN ranked USING (horizon)
GROUP BY horizon
