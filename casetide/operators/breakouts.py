"""Online breakout detection: find level shifts using only the data available on each day.

`casetide.operators.change_points` segments a series offline, so new data can move or remove a change point.
This module instead tests each day whether a two-level model fits the days since the last shift better than
a single level, by more than the penalty. Detections are never revised, so they are safe to send as alerts.

The optimal split is always a vertex of the convex hull of the cumulative sums (Romano, Eckley, Fearnhead
and Rigaill, 2023). The state of a series therefore only needs those few vertices, and the result is the same
as testing every split.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    inline_outer,
    isnotnull,
    lit,
    log1p,
    struct,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casetide.keys import COUNTRY_KEYS, Keys
from casetide.operators.panel import collect_series
from casetide.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHIFT_SCHEMA = (
    "date date, shift_date date, baseline_days int, baseline_level double, new_level double, gain double, "
    "is_breakout boolean"
)
_SPLITS_TYPE = "array<struct<rows int, total double, day int>>"
SEGMENT_STATE_TYPE = f"struct<rows int, total double, rose boolean, lower {_SPLITS_TYPE}, upper {_SPLITS_TYPE}>"


@dataclass(frozen=True)
class ShiftRule:
    """Thresholds for level shift detection.

    A shift needs a baseline of at least ``least_days`` rows and must reduce the sum of squared deviations
    by more than ``penalty``.
    """

    least_days: int = 7
    penalty: float = 5.0

    def __post_init__(self):
        if self.least_days < 1 or self.penalty < 0:
            raise ValueError(
                "A baseline needs at least one day, and the penalty must not be negative"
            )


DEFAULT_SHIFT_RULE = ShiftRule()


def detect_level_shifts(
    features: DataFrame, rule: ShiftRule = DEFAULT_SHIFT_RULE, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Return one row per level shift, with its detection ``date`` and the ``shift_date`` on which it began.

    Levels are means of ``ln(1 + ma_7)``: ``baseline_level`` over the ``baseline_days`` rows before the shift,
    and ``new_level`` over the rows since. ``gain`` is the reduction in squared deviations; ties go to the
    earliest split. The next baseline starts on ``date``. A shift is a breakout if it is upward and the
    previous shift was not.
    """
    return explode_shifts(update_shift_state(features, None, rule, keys), keys)


def update_shift_state(
    features: DataFrame,
    previous_state: DataFrame | None,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return the detected ``shifts`` and the current segment state (``stretch``) of each series in ``features``.

    Pass the state from an earlier call as ``previous_state`` to resume from it. However the days are split
    into batches, the shifts match those of `detect_level_shifts` on the full history.
    """
    result_type = DataType.fromDDL(
        f"struct<shifts array<struct<{SHIFT_SCHEMA}>>, stretch {SEGMENT_STATE_TYPE}>"
    )
    arrow_type = to_arrow_type(result_type)

    def update_series(
        days: pa.ListScalar, levels: pa.ListScalar, state: pa.StructScalar
    ) -> tuple[list, dict]:
        segment = _Stretch.restored(**state.as_py()) if state.is_valid else _Stretch()
        observations = zip(
            days.values.to_numpy().tolist(),
            levels.values.to_numpy().tolist(),
            strict=True,
        )
        shifts = list(segment.follow(observations, rule))
        return shifts, vars(segment)

    def update_batch(days: pa.Array, levels: pa.Array, states: pa.Array) -> pa.Array:
        return pa.array(list(map(update_series, days, levels, states)), arrow_type)

    log_levels = features.select(
        *keys, "date", unix_date("date").alias("day"), log1p("ma_7").alias("level")
    )
    series = collect_series(log_levels, keys).withColumn("series", struct(*keys))
    if previous_state is None:
        series = series.withColumn("stretch", lit(None).cast(SEGMENT_STATE_TYPE))
    else:
        keyed_state = previous_state.select(struct(*keys).alias("series"), "stretch")
        series = series.join(keyed_state.hint("merge"), "series", "left")
    result = arrow_udf(update_batch, result_type)("days.day", "days.level", "stretch")
    return series.select(*keys, result.alias("followed")).select(*keys, "followed.*")


def explode_shifts(shift_state: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Explode the output of `update_shift_state` into one row per shift."""
    return shift_state.select(*keys, inline_outer("shifts")).where(isnotnull("date"))


# A candidate split: (number of segment rows before the split, sum of their levels, day of the split).
_Split = tuple[int, float, int]

# Safety margin, well above the error that 6-decimal rounding or floating-point sums can add to a gain.
_GAIN_MARGIN = 1e-4


@dataclass
class _Stretch:
    """State of the segment since a series' last shift.

    Holds the row count, the sum of levels, whether the last shift was upward (``rose``), and the lower and
    upper convex hulls of the candidate splits.
    """

    rows: int = 0
    total: float = 0.0
    rose: bool = False
    lower: list[_Split] = field(default_factory=list)
    upper: list[_Split] = field(default_factory=list)

    @classmethod
    def restored(
        cls, rows: int, total: float, rose: bool, lower: list[dict], upper: list[dict]
    ) -> "_Stretch":
        hulls = (
            [(split["rows"], split["total"], split["day"]) for split in hull]
            for hull in (lower, upper)
        )
        return cls(rows, total, rose, *hulls)

    def follow(
        self, observations: Iterable[tuple[int, float]], rule: ShiftRule
    ) -> Iterator[tuple]:
        """Consume ``(day, level)`` pairs, yielding each shift and starting a new segment on the day it is detected.

        A new day cannot raise any split's gain by more than it adds to the segment's squared deviations. This
        gives an upper bound on the best gain, so splits are only evaluated when it could exceed the penalty.
        """
        gain_bound = math.inf
        for day, level in observations:
            rows, total = self.rows, self.total
            self.rows, self.total = rows + 1, total + level
            if rows >= rule.least_days:
                _extend_hull(self.lower, (rows, total, day), 1)
                _extend_hull(self.upper, (rows, total, day), -1)
            if not self.lower:
                continue
            gain_bound += (level - total / rows) ** 2 * rows / (rows + 1)
            if gain_bound + _GAIN_MARGIN <= rule.penalty:
                continue
            best_split = max(
                sorted({*self.lower, *self.upper}),
                key=lambda split: round(self._gain(split), 6),
            )
            gain_bound = self._gain(best_split)
            if round(gain_bound, 6) <= rule.penalty:
                continue
            (baseline_rows, _, shift_day), (old_mean, new_mean) = (
                best_split,
                self._means(best_split),
            )
            yield day, shift_day, baseline_rows, old_mean, new_mean, gain_bound, new_mean > old_mean and not self.rose
            self.rows, self.total, self.rose, self.lower, self.upper = (
                1,
                level,
                new_mean > old_mean,
                [],
                [],
            )
            gain_bound = 0.0

    def _means(self, split: _Split) -> tuple[float, float]:
        rows, total, _ = split
        return total / rows, (self.total - total) / (self.rows - rows)

    def _gain(self, split: _Split) -> float:
        rows, (old_mean, new_mean) = split[0], self._means(split)
        return (new_mean - old_mean) ** 2 * rows * (self.rows - rows) / self.rows


def _extend_hull(vertices: list[_Split], new_vertex: _Split, sign: int) -> None:
    """Append ``new_vertex`` to a lower convex hull in place, or to an upper hull if ``sign`` is negative."""
    new_rows, new_total, _ = new_vertex
    while len(vertices) > 1:
        (prev_rows, prev_total, _), (rows, total, _) = vertices[-2], vertices[-1]
        if not sign * (total - prev_total) / (rows - prev_rows) >= sign * (
            new_total - total
        ) / (new_rows - rows):
            break
        vertices.pop()
    vertices.append(new_vertex)
