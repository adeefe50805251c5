"""Alarms for locations that have stopped reporting, raised while the silence is still ongoing.

A silent location sends no rows to trigger processing, so each location has a timeout in Spark's state store.
Timeouts use event time, which advances with the other locations' reports, and never processing time.
"""

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    least,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casetide.functions.calendar import year_month
from casetide.functions.numeric import clamp
from casetide.keys import LOCATION_KEYS
from casetide.operators.reports import filter_valid_reports
from casetide.operators.silences import (
    DEFAULT_CADENCE_RULE,
    SILENCE_KEYS,
    SILENCE_SCHEMA,
    SILENCE_TIMEOUT,
    CadenceRule,
    overdue,
    detect_silences_from_timestamps,
)
from casetide.session import register_pickle_by_value
from casetide.sources.feeds import read_delivered_reports, stream_reports
from casetide.storage.files import Folder
from casetide.storage.keyed import KeyedTable
from casetide.storage.scratch import cached, materialize
from casetide.streaming.job import StreamJob

register_pickle_by_value(__name__)

_END_OF_FEED = "end of feed"
_SPAN_SCHEMA = "country string, province string, first bigint, last bigint"
_ALARM_UPDATE_SCHEMA = (
    "country string, province string, last_heard bigint, resumed bigint"
)
_STATE_SCHEMA = "spans array<array<bigint>>, is_alarmed boolean"
_BYTES_PER_REDUCTION = 96 << 20

# Timestamps are in epoch microseconds, while Spark's watermark and timeouts are in milliseconds.
_TICK_MICROS = 1000
# Event time is capped here, just below the maximum timestamp that pandas can represent.
_MAX_TIMESTAMP = dt.datetime(2262, 1, 1)
_EPOCH = dt.datetime(1970, 1, 1)


class SilenceMonitor(StreamJob):
    """Maintains ``alarms``, the streaming equivalent of `detect_silences`: opened as silences begin, closed as they end.

    Reports may arrive up to ``slack`` out of ``published_at`` order, which delays every alarm by the same
    amount. Later reports and duplicate deliveries are ignored. A location's state holds only its latest
    reporting span and any further spans within the slack, so it is bounded.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait: dt.timedelta = SILENCE_TIMEOUT,
        slack: dt.timedelta = dt.timedelta(),
    ):
        if wait <= dt.timedelta() or slack < dt.timedelta():
            raise ValueError(
                "The wait must be positive and the slack must not be negative"
            )
        super().__init__(spark, folder)
        self.alarms = KeyedTable(
            spark,
            f"{folder}/alarms",
            SILENCE_SCHEMA,
            SILENCE_KEYS,
            year_month("last_heard_at"),
        )
        self._wait, self._slack = wait, slack

    def open_alarms(self) -> DataFrame:
        """Return the alarms of locations that are currently silent."""
        return self.alarms.read().where(isnull("resumed_at")).drop("resumed_at")

    def overdue_alarms(
        self, now: dt.datetime, rule: CadenceRule = DEFAULT_CADENCE_RULE
    ) -> DataFrame:
        """Return the `open_alarms` that are `overdue` at ``now``. A naive ``now`` is interpreted as UTC."""
        now_utc = (
            now.astimezone(dt.timezone.utc).replace(tzinfo=None) if now.tzinfo else now
        )
        alarms = overdue(
            self.alarms.read(),
            _micros_to_timestamp(lit(_to_microseconds(now_utc - _EPOCH))),
            rule,
        )
        return alarms.where(isnull("resumed_at")).drop("resumed_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.alarms.changes.is_at(_END_OF_FEED):
            raise RuntimeError(
                "This watch has seen the end of its feed and cannot take further reports"
            )
        wait_micros = _to_microseconds(self._wait)
        report_times = filter_valid_reports(stream).select(
            *LOCATION_KEYS, "published_at"
        )
        # Spark drops rows at or before the watermark. Rounding up to the end of the millisecond keeps the newest row.
        span_end = clamp(col("last"), 0, _to_microseconds(_MAX_TIMESTAMP - _EPOCH))
        changes = (
            report_times.mapInArrow(partial(_spans, wait_micros), _SPAN_SCHEMA)
            .withColumn(
                "event_time",
                timestamp_micros(span_end - span_end % _TICK_MICROS + _TICK_MICROS - 1),
            )
            .withWatermark(
                "event_time", f"{_to_microseconds(self._slack)} microseconds"
            )
            .groupBy(*LOCATION_KEYS)
            .applyInPandasWithState(
                partial(_update_location_state, wait_micros),
                _ALARM_UPDATE_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return changes.select(
            *LOCATION_KEYS,
            _micros_to_timestamp(col("last_heard")).alias("last_heard_at"),
            _micros_to_timestamp(col("last_heard") + wait_micros).alias("alarm_at"),
            _micros_to_timestamp(col("resumed")).alias("resumed_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        changes = materialize(batch_df, "alarm-changes")
        if not changes.isEmpty():
            self.alarms.upsert(changes, batch_id)

    def finish(self, inbox: str) -> None:
        """Drain ``inbox`` once the feed has permanently ended, and flush the alarms still waiting on the watermark."""
        if (
            self.alarms.changes.is_at(_END_OF_FEED)
            or not Folder(self.spark, inbox).names()
        ):
            return
        self.catch_up(stream_reports(self.spark, inbox))
        reports = filter_valid_reports(read_delivered_reports(self.spark, inbox))
        max_event_time = least(
            F.max("published_at"),
            _micros_to_timestamp(lit(_to_microseconds(_MAX_TIMESTAMP - _EPOCH))),
        )
        (end_micros,) = reports.agg(
            timestamp_diff("MICROSECOND", _micros_to_timestamp(lit(0)), max_event_time)
        ).first()
        watermark = _micros_to_timestamp(
            lit(end_micros).cast("bigint")
            - _to_microseconds(self._slack)
            - _TICK_MICROS
        )
        is_watermark_unset = watermark <= _micros_to_timestamp(lit(_TICK_MICROS))
        # Before the watermark, only a location's latest timestamp can start a silence that is still pending.
        recent_timestamp = when(
            (col("published_at") >= watermark) | is_watermark_unset, col("published_at")
        )
        report_times = reports.groupBy(
            *LOCATION_KEYS, recent_timestamp.alias("recent")
        ).agg(F.max("published_at").alias("published_at"))
        is_pending = (
            coalesce("resumed_at", "alarm_at") >= watermark
        ) | is_watermark_unset
        with cached(report_times):
            self.alarms.upsert(
                detect_silences_from_timestamps(report_times, self._wait).where(
                    is_pending
                ),
                _END_OF_FEED,
            )


@dataclass
class _LocationState:
    """Per-location state: the ``spans`` [first, last] of uninterrupted reporting, oldest first.

    ``is_alarmed`` is true once an alarm has been raised for the silence after the oldest span.
    """

    spans: list[list[int]] = field(default_factory=list)
    is_alarmed: bool = False

    def add(self, spans: Iterable[list[int]], wait: int) -> None:
        merged: list[list[int]] = []
        for start, end in sorted([*self.spans, *spans]):
            if merged and start - merged[-1][1] <= wait:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        self.spans = merged

    def settle(self, watermark_ms: int, wait: int) -> Iterator[tuple[int, int | None]]:
        """Yield (last_heard, resumed) for each alarm whose start or end the watermark has just finalized."""
        while len(self.spans) > 1 and self.spans[1][0] // _TICK_MICROS <= watermark_ms:
            self.is_alarmed = False
            yield self.spans.pop(0)[1], self.spans[0][0]
        if (
            not self.is_alarmed
            and (self.spans[0][1] + wait) // _TICK_MICROS < watermark_ms
        ):
            self.is_alarmed = True
            yield self.spans[0][1], None

    def next_change(self, wait: int) -> int | None:
        """Return the watermark after which `settle` has more to emit even without new reports, if any."""
        open_timeouts = (
            [] if self.is_alarmed else [(self.spans[0][1] + wait) // _TICK_MICROS]
        )
        close_timeouts = [start // _TICK_MICROS - 1 for start, _ in self.spans[1:2]]
        return min(open_timeouts + close_timeouts, default=None)


def _spans(wait: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each location's timestamps to a min and max per bucket of width ``wait``, before the shuffle.

    With many locations, a single Arrow batch rarely repeats one, so batches are buffered and aggregated together.
    """
    batches = iter(batches)
    for first_batch in batches:
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _BYTES_PER_REDUCTION
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
            buffered_bytes += next_batch.nbytes
        table = pa.Table.from_batches(buffer)
        timestamps = table["published_at"].cast(pa.int64()).to_numpy()
        bucketed = pa.table(
            {name: table[name] for name in LOCATION_KEYS}
            | {"slot": timestamps // wait, "moment": timestamps}
        )
        spans = bucketed.group_by([*LOCATION_KEYS, "slot"]).aggregate(
            [("moment", "min"), ("moment", "max")]
        )
        yield from spans.drop_columns("slot").rename_columns(
            [*LOCATION_KEYS, "first", "last"]
        ).to_batches()


def _update_location_state(
    wait: int, location: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state of a location that has new spans or has timed out, and yield its alarm changes."""
    watermark_ms = state.getCurrentWatermarkMs()
    location_state = _LocationState(*state.get) if state.exists else _LocationState()
    for batch in batches:
        spans = [
            list(span)
            for span in zip(
                batch["first"].tolist(), batch["last"].tolist(), strict=True
            )
        ]
        if watermark_ms:
            spans = [
                [max(start, watermark_ms * _TICK_MICROS), end]
                for start, end in spans
                if end >= watermark_ms * _TICK_MICROS
            ]
        location_state.add(spans, wait)
    if not location_state.spans:
        return
    changes = (
        [(*location, *change) for change in location_state.settle(watermark_ms, wait)]
        if watermark_ms
        else []
    )
    state.update((location_state.spans, location_state.is_alarmed))
    if (timeout_ms := location_state.next_change(wait)) is not None:
        state.setTimeoutTimestamp(max(timeout_ms, 1))
    if changes:
        yield pd.DataFrame(
            changes, columns=[*LOCATION_KEYS, "last_heard", "resumed"], dtype=object
        )


def _to_microseconds(duration: dt.timedelta) -> int:
    return duration // dt.timedelta.resolution


def _micros_to_timestamp(microseconds: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", microseconds, lit(_EPOCH.isoformat()).cast("timestamp_ntz")
    )
