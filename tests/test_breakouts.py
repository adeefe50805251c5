"""Test streaming breakout detection against a reference that keeps the full history and evaluates every split."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from casetide import cli
from casetide.keys import LOCATION_KEYS
from casetide.operators import breakouts
from casetide.operators.breakouts import (
    ShiftRule,
    update_shift_state,
    detect_level_shifts,
    explode_shifts,
)
from casetide.session import create_small_dataframe
from casetide.streaming.outputs import BreakoutAlertSink
from tests.builders import day, moment, make_reports, totals, collect_sorted

STEP_SERIES = np.repeat([10, 1000, 90_000, 5, 400], 10)


def make_features(spark, series):
    rows = [
        (name, day(i), float(value))
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return create_small_dataframe(
        spark, rows[::-1], "country string, date date, ma_7 double"
    )


def generate_random_walks(n_series=12):
    rng = np.random.default_rng(5)
    return {
        f"walk {n:02}": np.exp(4 + rng.normal(0, 0.4, 15 * n + 1).cumsum())
        for n in range(n_series)
    }


def brute_force_breakouts(series, min_baseline_days=7, penalty=5):
    shifts = []
    for name, values in sorted(series.items()):
        levels = np.log1p(values)
        start = 0
        last_shift_was_up = False
        for end in range(1, len(levels) + 1):
            segment = levels[start:end]
            gains = {
                split: len(segment) * segment.var()
                - sum(len(part) * part.var() for part in np.split(segment, [split]))
                for split in range(min_baseline_days, len(segment))
            }
            split = max(gains, key=gains.get, default=None)
            if split is not None and gains[split] > penalty:
                old_mean = segment[:split].mean()
                new_mean = segment[split:].mean()
                metrics = map(approx, (old_mean, new_mean, gains[split]))
                shifts.append(
                    (
                        name,
                        day(end - 1),
                        day(start + split),
                        split,
                        *metrics,
                        new_mean > old_mean and not last_shift_was_up,
                    )
                )
                start = end - 1
                last_shift_was_up = new_mean > old_mean
    return shifts


@pytest.mark.parametrize(("least_days", "penalty"), [(7, 5), (1, 0.5), (20, 40)])
def test_convex_hull_pruning_matches_brute_force(spark, least_days, penalty):
    shifts_df = detect_level_shifts(
        make_features(spark, generate_random_walks()), ShiftRule(least_days, penalty)
    )
    assert (
        collect_sorted(shifts_df)
        == brute_force_breakouts(generate_random_walks(), least_days, penalty)
        != []
    )


def test_detection_delay_depends_on_step_size_and_only_first_consecutive_rise_is_breakout(
    spark,
):
    series = {
        "steps": STEP_SERIES,
        "doubling": np.repeat([99, 199], 40),
        "flat": [3] * 400,
        "short": [1] * 6 + [9000],
    }
    assert collect_sorted(
        detect_level_shifts(make_features(spark, series)),
        "country",
        "date",
        "shift_date",
        "is_breakout",
    ) == [
        ("doubling", day(54), day(40), True),
        ("steps", day(10), day(10), True),
        ("steps", day(20), day(20), False),
        ("steps", day(30), day(30), False),
        ("steps", day(40), day(40), True),
    ]


def test_long_stationary_series_keeps_few_hull_vertices_in_state(spark):
    stationary_df = make_features(
        spark, {"A": np.random.default_rng(2).poisson(500, 3000)}
    )
    (state,) = update_shift_state(stationary_df, None).collect()
    assert (
        state.stretch.rows == 3000
        and len(state.stretch.lower + state.stretch.upper) < 40
    )


def test_skips_split_evaluation_when_no_shift_is_possible(monkeypatch):
    evaluated_splits = []
    original_gain = breakouts._Stretch._gain
    monkeypatch.setattr(
        breakouts._Stretch,
        "_gain",
        lambda segment, split: evaluated_splits.append(split)
        or original_gain(segment, split),
    )
    levels = np.log1p([*np.random.default_rng(2).poisson(500, 3000), 50_000]).tolist()
    shifts = list(breakouts._Stretch().follow(enumerate(levels), ShiftRule()))
    assert [shift[:2] for shift in shifts] == [(3000, 3000)] and len(
        evaluated_splits
    ) < 300


def test_state_carries_over_for_null_keys(spark):
    features = make_features(spark, {"A": STEP_SERIES}).withColumn(
        "province", lit(None).cast("string")
    )
    initial_state = update_shift_state(
        features.filter(col("date") < day(9)), None, keys=LOCATION_KEYS
    )
    updated_state = update_shift_state(
        features.filter(col("date") >= day(9)), initial_state, keys=LOCATION_KEYS
    )
    assert collect_sorted(
        explode_shifts(updated_state, LOCATION_KEYS).drop("province")
    ) == brute_force_breakouts({"A": STEP_SERIES})


def test_sink_output_is_unaffected_by_batching_failures_and_replays(
    spark, tmp_path, stop_before_publishing
):
    features = make_features(spark, generate_random_walks())
    # One country is missing from the second batch; its rows arrive late, in the third.
    in_second_batch = (col("date") < day(90)) & (col("country") != "walk 11")
    batch_id_col = when(col("date") < day(33), 0).when(in_second_batch, 1).otherwise(2)

    def add_batch(batch_id):
        BreakoutAlertSink(spark, str(tmp_path)).add(
            features.filter(batch_id_col == batch_id), str(batch_id)
        )

    add_batch(0)
    for table in ("shifts", "stretches"):
        stop_before_publishing(table)
        with pytest.raises(InterruptedError):
            add_batch(1)
    for batch_id in (1, 1, 2):
        add_batch(batch_id)
    assert collect_sorted(
        BreakoutAlertSink(spark, str(tmp_path)).shifts.read()
    ) == brute_force_breakouts(generate_random_walks())


def test_cli_monitor_writes_breakouts(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    counts = totals([10] * 20 + [5000] * 2)
    reports = make_reports(
        spark, [("A", None, i, count, moment(i)) for i, count in enumerate(counts)]
    )
    reports.write.parquet(f"{tmp_path}/inbox")
    cli.main(
        ["monitor", f"{tmp_path}/inbox", f"{tmp_path}/out", "--breakouts", "--finish"]
    )
    assert collect_sorted(
        BreakoutAlertSink(spark, f"{tmp_path}/out").shifts.read(), "date", "is_breakout"
    ) == [(day(21), True)]


def test_rejects_zero_day_baseline():
    with pytest.raises(ValueError, match="at least one day"):
        ShiftRule(least_days=0)
