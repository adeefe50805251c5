-- Spikes against each country's earlier rows.
earlier_baselines AS (
    SELECT country, date, ma_7, count(*) OVER earlier AS baseline_rows, avg(ma_7) OVER earlier AS baseline_mean,
           stddev_samp(ma_7) OVER earlier AS baseline_std
    FROM features
    WINDOW earlier AS (PARTITION BY country ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY min(ma_7) OVER earlier < max(ma_7) OVER earlier
),
live_alerts AS (
    SELECT *, (ma_7 - baseline_mean) / baseline_std AS z_score FROM earlier_baselines WHERE round(z_score, 6) > 2.5
)
