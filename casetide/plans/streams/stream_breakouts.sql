-- Shifts of level in the reports that came on time. From each shift on, every day tries every split.
-- steps: on_time_reports, current_reports, report_panel, averages, growth, features
WITH RECURSIVE sums AS MATERIALIZED (
    SELECT country, date, row_number() OVER series AS row_no, sum(ln(1 + ma_7)) OVER series AS through,
           through - ln(1 + ma_7) AS before
    FROM features
    WINDOW series AS (PARTITION BY country ORDER BY date)
),
shifts AS (
    SELECT country, row_no, before, date, NULL::DATE AS shift_date, NULL::INT AS baseline_days,
           0::DOUBLE AS baseline_level, 0::DOUBLE AS new_level, NULL::DOUBLE AS gain, false AS is_breakout
    FROM sums WHERE row_no = 1
    UNION ALL
    SELECT country, row_no, before, date, split_date, n_old::INT, old, new,
           (new - old) ** 2 * n_old * n_new / (n_old + n_new) AS saved, new > old AND NOT rose
    FROM (
        SELECT today.*, split.date AS split_date, start.new_level > start.baseline_level AS rose,
               split.row_no - start.row_no AS n_old, today.row_no - split.row_no + 1 AS n_new,
               (split.before - start.before) / n_old AS old, (today.through - split.before) / n_new AS new
        FROM shifts start
        JOIN sums split ON split.country = start.country AND split.row_no >= start.row_no + 7
        JOIN sums today ON today.country = split.country AND today.row_no >= split.row_no
    )
    WHERE round(saved, 6) > 5
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY row_no, round(saved, 6) DESC, n_old) = 1
)
SELECT * EXCLUDE (row_no, before) FROM shifts WHERE shift_date IS NOT NULL
