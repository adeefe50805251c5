-- Countries per label now and a week ago.
-- steps: sheet_cells, sheet_panel, averages, growth, features, scored, snapshot
WITH week_ago AS (
    SELECT arg_max(risk_label, date) AS risk_label
    FROM scored
    WHERE risk_label IS NOT NULL AND date <= (SELECT max(date) - 7 FROM scored)
    GROUP BY country
)
SELECT *, count_now - count_week_ago AS change
FROM (
    SELECT name AS risk_label, (SELECT max(date) FROM scored) AS as_of,
           (SELECT count(*) FROM snapshot WHERE snapshot.risk_label = name) AS count_now,
           (SELECT count(*) FROM week_ago WHERE week_ago.risk_label = name) AS count_week_ago
    FROM (VALUES ('Low'), ('Medium'), ('High')) labels (name)
)
