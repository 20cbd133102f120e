"""Run user-defined logic on each key's rows in order, with per-key state and timers, using ``transformWithState``.

Use this for rules that cannot be expressed as an aggregation or join. All times are epoch microseconds.

A state store call from Python costs far more than processing a row, so keys are hashed into buckets. The keys in a
bucket share one state store entry and one Spark timer, which is set to the earliest of their timers.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import StructType

from millrace.functions.numbers import floor_div
from millrace.operators.episodes import (
    CLOSES_EPISODE,
    EPISODE_NO,
    EpisodeSpec,
    split_episodes,
)
from millrace.operators.unions import INPUT
from millrace.streaming.arrival import WatermarkedRows
from millrace.streaming.job import StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.packing import serialize_columns
from millrace.streaming.timers import (
    TimerProcessor,
    Timers,
    timestamps_to_micros,
    process_with_timers,
    with_clock,
)

NUM_BUCKETS = 65_536

_ROWS_PER_CHUNK = 32

_BUCKET = "_bucket"
_PACKED_KEY = "_packed_key"


class KeyTimers:
    """Timers for a single key. Times are rounded down to milliseconds and deduplicated."""

    def __init__(self, times: Iterable[int] = ()):
        self.times = set(times)

    def set(self, time: int) -> None:
        """Register a timer that fires once time advances strictly past ``time``."""
        self.times.add(time // 1000 * 1000)

    def delete(self, time: int) -> None:
        """Delete a timer if it exists."""
        self.times.discard(time // 1000 * 1000)

    def clear(self) -> None:
        """Delete all timers."""
        self.times.clear()

    def earliest(self) -> int | None:
        """Return the time of the next timer, or ``None`` if no timer is set."""
        return min(self.times) if self.times else None


class KeyContext(NamedTuple):
    """State and timers for one key. ``state`` holds the fields of ``state_schema`` and is not stored when empty."""

    key: tuple
    state: dict[str, Any]
    timers: KeyTimers


class KeyedLogic(ABC):
    """Base class for user-defined logic. Both callbacks may yield tuples that match ``output_schema``."""

    state_schema: str
    output_schema: str

    @abstractmethod
    def on_row(self, row: Row, context: KeyContext) -> Iterable[tuple] | None:
        """Handle a row. Timers earlier than the row's time have already fired."""

    def on_timer(self, time: int, context: KeyContext) -> Iterable[tuple] | None:
        """Handle a timer. It fires once time advances strictly past it, or at the end of the input."""
        return None

    def episodes(self) -> EpisodeSpec | None:
        """Override to process a key's episodes in separate tasks and filter out idle rows before they reach Python."""
        return None


class ConnectedLogic(KeyedLogic):
    """Logic over the output of ``connect``, with shared state and timers. Define ``on_<input>`` for each input."""

    def on_row(self, row: Row, context: KeyContext) -> Iterable[tuple] | None:
        return getattr(self, f"on_{row[INPUT]}")(row, context)


def run_keyed_logic(
    job: StreamJob,
    stream: DataFrame,
    prepare: Callable[[MicroBatch], WatermarkedRows],
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    logic: KeyedLogic,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Run ``logic`` per key and return a stream of the key columns and its output.

    ``prepare`` returns the rows to process from a micro-batch and the watermark after them. A key's rows in each
    micro-batch are sorted in one task, so ``prepare`` should prefilter hot keys unless the logic declares ``episodes``.

    A micro-batch rewrites every bucket it touches, so choose ``num_buckets`` to keep at most a few hundred stateful
    keys per bucket. The bucket count must not change when a job is resumed.
    """

    def prepare_chunks(batch: MicroBatch) -> DataFrame:
        df, watermark = prepare(batch)
        episodes_df = split_episodes(
            df, keys, time, order, logic.episodes(), resumes=batch.id > 0
        )
        return with_clock(
            batch,
            _chunk_rows_by_bucket(
                timestamps_to_micros(episodes_df), [*keys, EPISODE_NO], num_buckets
            ),
            watermark,
        )

    chunks_df = job.relay(stream, prepare_chunks, closes=True)
    key_schema = chunks_df.select(
        *(col("values")[name][0].alias(name) for name in keys)
    ).schema
    return process_with_timers(
        chunks_df, [_BUCKET], _KeyedLogicProcessor(logic, key_schema, time, order)
    ).drop(_BUCKET)


def _chunk_rows_by_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Group each bucket's rows into small columnar chunks (one array per column), which Python deserializes faster."""
    keyed_df = df.withColumn(_PACKED_KEY, serialize_columns(*keys))
    bucketed_df = keyed_df.select(
        pmod(xxhash64(_PACKED_KEY), lit(num_buckets)).alias(_BUCKET),
        struct("*").alias("row"),
    )
    numbered_df = bucketed_df.withColumn(
        "number", row_number().over(Window.partitionBy(_BUCKET).orderBy(_BUCKET))
    )
    grouped_by_chunk = numbered_df.groupBy(
        _BUCKET, floor_div(col("number"), _ROWS_PER_CHUNK)
    )
    values = struct(*(col("rows")[name].alias(name) for name in keyed_df.columns))
    return grouped_by_chunk.agg(collect_list("row").alias("rows")).select(
        _BUCKET, values.alias("values")
    )


class _KeyedLogicProcessor(TimerProcessor):
    """Process one bucket, storing per-key state (``states``) and pending timers (``waiting``) by serialized key."""

    def __init__(
        self, logic: KeyedLogic, key_schema: StructType, time: str, order: Sequence[str]
    ):
        self.output_schema = StructType(
            [*key_schema, *StructType.fromDDL(logic.output_schema)]
        ).toDDL()
        state_schema = StructType.fromDDL(logic.state_schema)
        self._entry_schema = f"""states MAP<STRING, STRUCT<{state_schema.toDDL()}>>,
            waiting MAP<STRING, STRUCT<key: STRUCT<{key_schema.toDDL()}>, times: ARRAY<BIGINT>>>"""
        self._fields = state_schema.names
        self._keys = key_schema.names
        self._logic = logic
        self._time = time
        self._order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._entry = handle.getValueState("state", self._entry_schema)

    def advance(
        self, key: tuple, rows: list[Row], timers: Timers, now: int
    ) -> Iterator[tuple]:
        stored_entry = self._entry.get()
        states, pending_timers = (
            Row(entry=list(stored_entry)).asDict(recursive=True)["entry"]
            if stored_entry
            else ({}, {})
        )
        rows_by_key = defaultdict(
            list,
            {
                serialized_key: []
                for serialized_key, timer_entry in pending_timers.items()
                if min(timer_entry["times"]) < now
            },
        )
        for values in map(itemgetter("values"), rows):
            for serialized_key, row in zip(
                values[_PACKED_KEY], map(Row(*values), *values.values()), strict=True
            ):
                rows_by_key[serialized_key].append(row)

        for serialized_key, key_rows in rows_by_key.items():
            timer_entry = pending_timers.pop(serialized_key, None) or {
                "key": key_rows[0],
                "times": (),
            }
            key_values = tuple([timer_entry["key"][name] for name in self._keys])
            context = KeyContext(
                key_values,
                states.pop(serialized_key, {}),
                KeyTimers(timer_entry["times"]),
            )
            yield from self._advance_key(context, key_rows, now)
            if context.state:
                states[serialized_key] = tuple(map(context.state.get, self._fields))
            if context.timers.times:
                pending_timers[serialized_key] = {
                    "key": key_values,
                    "times": list(context.timers.times),
                }

        if states or pending_timers:
            self._entry.update((states, pending_timers))
        elif stored_entry:
            self._entry.clear()
        earliest = min(
            (min(timer_entry["times"]) for timer_entry in pending_timers.values()),
            default=None,
        )
        if earliest != timers.earliest():
            timers.clear()
            if earliest is not None:
                timers.set(earliest)

    def _advance_key(
        self, context: KeyContext, rows: list[Row], now: int
    ) -> Iterator[tuple]:
        for row in sorted(rows, key=itemgetter(*self._order)):
            if context.timers.times and (time := row[self._time]) is not None:
                yield from self._catch_up(context, time)
            for output in self._logic.on_row(row, context) or ():
                yield *context.key, *output
            if row[CLOSES_EPISODE] and (context.state or context.timers.times):
                raise RuntimeError(
                    f"{type(self._logic).__name__} kept state after a row that closes an episode: {row}"
                )
        yield from self._catch_up(context, now)

    def _catch_up(self, context: KeyContext, now: int) -> Iterator[tuple]:
        """Fire all timers earlier than ``now``.

        Spark fires timers only after all rows of a micro-batch, which would make results depend on batch boundaries.
        """
        while (
            timer_time := context.timers.earliest()
        ) is not None and timer_time < now:
            context.timers.delete(timer_time)
            for output in self._logic.on_timer(timer_time, context) or ():
                yield *context.key, *output
