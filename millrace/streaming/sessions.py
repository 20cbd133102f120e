"""Streaming session windows, either closed by a watermark or maintained in a table with unbounded lateness."""

from collections.abc import Iterator, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, unix_micros
from pyspark.sql.streaming import StatefulProcessorHandle

from millrace.functions.times import instant
from millrace.operators.measures import Measures, to_partial_columns
from millrace.operators.sessions import (
    SESSION_BOUNDS,
    SESSION_END,
    aggregate_sessions,
    label_sessions,
    merge_sessions,
    with_initial_session_bounds,
)
from millrace.operators.watermarks import is_behind_watermark
from millrace.streaming.arrival import latest_time
from millrace.streaming.job import StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.tables import IS_DELETED
from millrace.streaming.timers import (
    MAX_TIME_MICROS,
    TimerProcessor,
    Timers,
    process_with_timers,
    with_clock,
)


def buffer_until_session_closed(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str,
    watermark: int | None,
) -> DataFrame:
    """Buffer rows until the watermark passes the end of their session, and return the rows of closed sessions.

    ``df`` must not contain rows behind the watermark, as they could belong to a session that was already emitted.
    """
    sessionized = batch.cache(
        label_sessions(
            with_initial_session_bounds(
                batch.with_held("open_sessions", df), time_col, gap
            ),
            keys,
        )
    )
    is_closed = _is_session_closed(batch, watermark)
    batch.hold("open_sessions", sessionized.filter(~is_closed).select(*df.columns))
    return sessionized.filter(is_closed)


def close_sessions(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str | Column,
    measures: Measures,
    watermark: int | None,
) -> DataFrame:
    """Merge rows into the open sessions and return the newly closed sessions. Rows must not be behind the watermark."""
    partial_sessions = (
        with_initial_session_bounds(df, time_col, gap)
        .withColumns(to_partial_columns(measures))
        .select(*keys, *SESSION_BOUNDS, *measures)
    )
    sessions = batch.cache(
        merge_sessions(
            batch.with_held("open_sessions", partial_sessions), keys, measures
        )
    )
    is_closed = _is_session_closed(batch, watermark)
    batch.hold("open_sessions", sessions.filter(~is_closed))
    return sessions.filter(is_closed)


def stream_session_changelog(
    job: StreamJob,
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str | Column,
    totals: Measures,
    *,
    once_ended: bool = False,
    cumulative: bool = False,
) -> DataFrame:
    """Return a changelog stream of sessions with integer ``totals``. Arbitrarily late rows can extend or merge them.

    A superseded session is retracted by emitting it again with ``is_deleted`` set. Each micro-batch is pre-aggregated
    into partial sessions, so a hot key adds little state, and stored sessions are only scanned back to the key's
    earliest new row.

    Args:
        once_ended: Emit a session only after event time has passed its end, or the input has ended.
        cumulative: Sum all of the key's rows up to the session end, rather than only the session's own rows.
    """

    def preaggregate_sessions(batch: MicroBatch) -> DataFrame:
        now = latest_time(batch, time_col) if once_ended else MAX_TIME_MICROS
        sessions = aggregate_sessions(batch.rows, keys, time_col, gap, totals)
        bounds = (unix_micros(name).alias(name) for name in SESSION_BOUNDS)
        return with_clock(
            batch, sessions.select(*keys, *bounds, array(*totals).alias("totals")), now
        )

    output_fields = [
        *(f"{name} TIMESTAMP" for name in SESSION_BOUNDS),
        *(f"{name} BIGINT" for name in totals),
    ]
    processor = _SessionChangelogProcessor(
        ", ".join([*output_fields, f"{IS_DELETED} BOOLEAN"]), cumulative
    )
    return process_with_timers(
        job.relay(stream, preaggregate_sessions, closes=once_ended), keys, processor
    )


class _Session(NamedTuple):
    start: int
    end: int
    totals: list[int]
    so_far: list[int]


class _SessionChangelogProcessor(TimerProcessor):
    """Stores a key's sessions indexed in time order. The first ``reported`` sessions have already been emitted."""

    def __init__(self, output_schema: str, cumulative: bool):
        self.output_schema = output_schema
        self._cumulative = cumulative

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        session_schema = (
            "start BIGINT, end BIGINT, totals ARRAY<BIGINT>, so_far ARRAY<BIGINT>"
        )
        self._sessions = handle.getMapState("sessions", "number BIGINT", session_schema)
        self._counts = handle.getValueState("counts", "stored BIGINT, reported BIGINT")

    def advance(
        self, key: tuple, rows: list[Row], timers: Timers, now: int
    ) -> Iterator[tuple]:
        num_stored, num_emitted = self._counts.get() or (0, 0)
        retractions, upserts = set(), set()
        if rows:
            reopened, merged = self._merge(rows, num_stored)
            num_unchanged = num_stored - len(reopened)
            retractions = {
                self._report(session)
                for session in reopened[: max(num_emitted - num_unchanged, 0)]
            }
            num_stored, num_emitted = num_unchanged + len(merged), min(
                num_emitted, num_unchanged
            )
        timers.clear()
        while num_emitted < num_stored:
            session = self._session(num_emitted)
            if session.end >= now:
                timers.set(session.end)
                break
            upserts.add(self._report(session))
            num_emitted += 1
        self._counts.update((num_stored, num_emitted))
        return ((*record, record in retractions) for record in retractions ^ upserts)

    def _merge(
        self, rows: list[Row], num_stored: int
    ) -> tuple[list[_Session], list[_Session]]:
        """Merge partial sessions into state. Return the sessions from the earliest partial on, before and after."""
        partials = [
            _Session(row.session_start, row.session_end, row.totals, []) for row in rows
        ]
        earliest_start = min(partials).start
        running_totals = [0] * len(partials[0].totals)
        reopened = []
        for session in map(self._session, reversed(range(num_stored))):
            if session.end < earliest_start:
                running_totals = session.so_far
                break
            reopened.append(session)

        merged: list[_Session] = []
        for start, end, totals, _ in sorted(partials + reopened):
            running_totals = list(map(add, running_totals, totals))
            if merged and start <= merged[-1].end:
                previous = merged.pop()
                start = previous.start
                end = max(previous.end, end)
                totals = list(map(add, previous.totals, totals))
            merged.append(_Session(start, end, totals, running_totals))
        num_unchanged = num_stored - len(reopened)
        for index, session in enumerate(merged, num_unchanged):
            self._sessions.updateValue((index,), tuple(session))
        for index in range(num_unchanged + len(merged), num_stored):
            self._sessions.removeKey((index,))
        return reopened[::-1], merged

    def _session(self, index: int) -> _Session:
        return _Session(*self._sessions.getValue((index,)))

    def _report(self, session: _Session) -> tuple[int, ...]:
        return (
            session.start,
            session.end,
            *(session.so_far if self._cumulative else session.totals),
        )


def _is_session_closed(batch: MicroBatch, watermark: int | None) -> Column:
    """Check whether a session is closed. Its end is inclusive, so the watermark must be strictly past it."""
    return is_behind_watermark(SESSION_END, instant(watermark)) | batch.is_last
