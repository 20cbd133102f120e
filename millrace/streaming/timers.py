"""Stateful processors with event-time timers driven by a job-controlled clock.

State and timers come from Spark's ``transformWithState``. Spark fires a timer once the watermark passes it, and here
the watermark is derived from a ``clock`` column. The job therefore controls event-time progress, no row is dropped as
late, and all timers fire at the end of the input. All times are epoch microseconds.
"""

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from millrace.operators.unions import union_all
from millrace.streaming.micro_batch import MicroBatch

MAX_TIME_MICROS = 2**62

# Spark's watermark can't precede the epoch, so times are offset to count from the start of year 1.
_MIN_TIME_MICROS = -62_135_596_800_000_000


class Timers:
    """Spark timers for the current key. Times are rounded down to milliseconds, with at most one timer for each."""

    def __init__(
        self, handle: StatefulProcessorHandle, firing_expiry_ms: int | None = None
    ):
        self._handle = handle
        self._expiring = firing_expiry_ms
        self._registered = set(handle.listTimers())

    def set(self, time: int) -> None:
        """Register a timer that fires once the clock is strictly past ``time``."""
        if (expiry_ms := _to_expiry_millis(time)) not in self._registered:
            self._handle.registerTimer(expiry_ms)
            self._registered.add(expiry_ms)

    def delete(self, time: int) -> None:
        """Delete the timer for ``time``, if one is registered."""
        if (expiry_ms := _to_expiry_millis(time)) in self._registered:
            self._registered.remove(expiry_ms)
            # Spark automatically deletes the timer that is currently firing.
            if expiry_ms != self._expiring:
                self._handle.deleteTimer(expiry_ms)

    def clear(self) -> None:
        """Delete all timers for the current key."""
        while (time := self.earliest()) is not None:
            self.delete(time)

    def earliest(self) -> int | None:
        """Return the time of the earliest registered timer, or ``None`` if there are no timers."""
        return (
            (min(self._registered) - 1) * 1000 + _MIN_TIME_MICROS
            if self._registered
            else None
        )


class TimerProcessor(StatefulProcessor):
    """A stateful processor that handles both input rows and expired timers in a single callback."""

    output_schema: str

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle

    @abstractmethod
    def advance(
        self, key: tuple, rows: list[Row], timers: Timers, now: int
    ) -> Iterable[tuple]:
        """Process any new rows for a key, advance its state to ``now``, and return ``output_schema`` tuples."""

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        if rows := [row for row in rows if not row.is_tick]:
            yield from self._outputs(
                key, rows, Timers(self._handle), max(row.clock for row in rows)
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000 + _MIN_TIME_MICROS
        return self._outputs(
            key, [], Timers(self._handle, expiredTimerInfo.getExpiryTimeInMs()), now
        )

    def _outputs(
        self, key: tuple, rows: list[Row], timers: Timers, now: int
    ) -> Iterator[Row]:
        return (
            Row(output=(*key, *output))
            for output in self.advance(tuple(key), rows, timers, now)
        )


def with_clock(batch: MicroBatch, df: DataFrame, now: int | None) -> DataFrame:
    """Add a ``clock`` column, plus a heartbeat row (``is_tick``) so that the clock advances even on empty batches.

    Timestamp columns are converted to epoch microseconds.
    """
    now = MAX_TIME_MICROS if batch.is_last else _MIN_TIME_MICROS if now is None else now
    heartbeat_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_tick")
    )
    return union_all(timestamps_to_micros(df), heartbeat_df).withColumn(
        "clock", lit(now).cast("long")
    )


def timestamps_to_micros(df: DataFrame) -> DataFrame:
    """Convert all timestamp columns to epoch microseconds."""
    return df.withColumns(
        {name: unix_micros(name) for name, dtype in df.dtypes if dtype == "timestamp"}
    )


def process_with_timers(
    clocked_df: DataFrame, keys: Sequence[str], processor: TimerProcessor
) -> DataFrame:
    """Run a processor over a stream produced by ``with_clock``, and return the key columns and its output columns."""
    output_schema = StructType(
        [*clocked_df.select(*keys).schema, *StructType.fromDDL(processor.output_schema)]
    )
    event_time_df = clocked_df.withColumn(
        "_spark_clock", to_watermark_timestamp(col("clock"))
    )
    grouped = (
        event_time_df.withWatermark("_spark_clock", "0 seconds")
        .drop("_spark_clock")
        .groupBy(*keys)
    )
    processed_df = grouped.transformWithState(
        processor, StructType().add("output", output_schema), "append", "EventTime"
    )
    return processed_df.select("output.*")


def to_watermark_timestamp(time: Column) -> Column:
    """Convert epoch microseconds to an offset timestamp that works as a watermark even for pre-epoch times."""
    return timestamp_micros(time - _MIN_TIME_MICROS)


def _to_expiry_millis(time: int) -> int:
    """Return the first millisecond on Spark's offset clock that is strictly after ``time``."""
    return (time - _MIN_TIME_MICROS) // 1000 + 1
