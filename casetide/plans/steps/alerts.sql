-- Z-scores over each series' whole history, and the alerts as published.
baselines AS (
    SELECT *, avg(ma_7) OVER series AS mean_ma_7,
           CASE WHEN count(*) OVER series = 1 THEN NULL
                WHEN min(ma_7) OVER series = max(ma_7) OVER series THEN 0
                ELSE stddev_samp(ma_7) OVER series END AS std_ma_7
    FROM scored
    WINDOW series AS (PARTITION BY release_date, country)
),
z_scores AS (SELECT *, (ma_7 - mean_ma_7) / nullif(std_ma_7, 0) AS z_score FROM baselines),
alerts AS (
    SELECT release_date, country, strftime(date, '%Y-%m-%d') AS date, round_even(ma_7 * 10, 0) / 10 AS ma_7,
           round_even(z_score * 100, 0) / 100 AS z_score, coalesce(risk_label, 'nan') AS risk_label
    FROM z_scores
    WHERE z_scores.z_score > 2.5
)
