"""Streaming session windows that fire on close, and fire again whenever a late row extends or merges them."""

import math
from collections.abc import Sequence
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StatefulProcessorHandle

from millrace.functions.times import duration_to_micros, period_index
from millrace.operators.measures import (
    aggregate,
    first_row,
    max_measure,
    min_measure,
    row_count,
)
from millrace.operators.watermarks import WATERMARK
from millrace.streaming.arrival import SEQ, assign_watermarks
from millrace.streaming.job import StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.packing import serialize_columns, deserialize_columns
from millrace.streaming.timers import (
    TimerProcessor,
    Timers,
    process_with_timers,
    with_clock,
)


def stream_session_firings(
    job: StreamJob,
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str,
    delay: str,
    allowed_lateness: str,
) -> DataFrame:
    """Return a stream of session firings per key, along with the rows dropped for exceeding the allowed lateness.

    Each firing has its session's ``last_seq``, bounds and ``row_cnt``, and a ``firing_kind`` of ``on_time`` or
    ``late``. ``replaces`` lists the ``last_seq`` of each firing it supersedes. Dropped rows are emitted in full in the
    ``dropped`` column.

    A row ahead of the watermark can neither fire a session nor overlap one that has already fired. Such rows are
    order-independent, so they are pre-aggregated into time buckets one gap wide. Even for a hot key, only late rows
    are processed individually.
    """

    def preaggregate_on_time_rows(batch: MicroBatch) -> DataFrame:
        rows, watermark = assign_watermarks(batch, time_col, delay)
        is_late = col(time_col) <= col(WATERMARK)
        group_cols = [
            *keys,
            period_index(time_col, gap).alias("slot"),
            when(is_late, serialize_columns(*stream.columns)).alias("row"),
        ]
        measures = {
            "first": first_row(SEQ, WATERMARK),
            "last_seq": max_measure(SEQ),
            "earliest": min_measure(time_col),
            "latest": max_measure(time_col),
            "row_cnt": row_count(),
        }
        partial_sessions = (
            aggregate(rows, group_cols, measures)
            .select("*", "first.*")
            .drop("first", "slot")
        )
        return with_clock(batch, partial_sessions, watermark)

    staged = job.relay(
        stream.filter(col(time_col).isNotNull()), preaggregate_on_time_rows, closes=True
    )
    firings = process_with_timers(
        staged, keys, _LateSessionProcessor(gap, allowed_lateness)
    )
    return firings.withColumn("dropped", deserialize_columns("dropped", stream.schema))


class _Session(NamedTuple):
    """Session state. ``published`` holds the ``last_seq`` of each firing that currently covers the session's rows."""

    last_seq: int
    start: int
    end: int
    row_cnt: int
    published: list[int]

    @property
    def has_fired(self) -> bool:
        return self.published == [self.last_seq]

    def fire(self, firing_kind: str, outputs: list[tuple]) -> "_Session":
        outputs.append((*self, firing_kind, None))
        return self._replace(published=[self.last_seq])


class _LateSessionProcessor(TimerProcessor):
    """Stores a key's unexpired sessions and sets a timer for the next session close or expiry."""

    output_schema = """last_seq BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, row_cnt BIGINT,
        replaces ARRAY<BIGINT>, firing_kind STRING, dropped STRING"""

    def __init__(self, gap: str, allowed_lateness: str):
        self._gap = duration_to_micros(gap)
        self._lateness = duration_to_micros(allowed_lateness)

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        session_fields = "last_seq: BIGINT, start: BIGINT, end: BIGINT, row_cnt: BIGINT, published: ARRAY<BIGINT>"
        self._sessions = handle.getValueState(
            "sessions", f"sessions ARRAY<STRUCT<{session_fields}>>"
        )

    def advance(
        self, key: tuple, rows: list[Row], timers: Timers, now: int
    ) -> list[tuple]:
        sessions, outputs = [
            _Session(*session) for session in (self._sessions.get() or [[]])[0]
        ], []
        for row in sorted(rows, key=itemgetter(SEQ)):
            watermark = -math.inf if row[WATERMARK] is None else row[WATERMARK]
            sessions = self._add(
                row, self._pass_time(sessions, watermark, outputs), watermark, outputs
            )
        sessions = self._pass_time(sessions, now, outputs)
        timers.clear()
        if sessions:
            self._sessions.update(([tuple(session) for session in sessions],))
            timers.set(
                min(
                    session.end + self._lateness * session.has_fired
                    for session in sessions
                )
                - 1
            )
        else:
            self._sessions.clear()
        return outputs

    def _pass_time(
        self, sessions: list[_Session], watermark: float, outputs: list[tuple]
    ) -> list[_Session]:
        updated = (
            s.fire("on_time", outputs) if s.end <= watermark and not s.has_fired else s
            for s in sessions
        )
        return [
            session for session in updated if session.end + self._lateness > watermark
        ]

    def _add(
        self, row: Row, sessions: list[_Session], watermark: float, outputs: list[tuple]
    ) -> list[_Session]:
        incoming = _Session(
            row.last_seq, row.earliest, row.latest + self._gap, row.row_cnt, []
        )
        overlapping = [
            session
            for session in sessions
            if session.start <= incoming.end and incoming.start <= session.end
        ]
        seqs, starts, ends, counts, published = zip(incoming, *overlapping, strict=True)
        merged = _Session(
            max(seqs), min(starts), max(ends), sum(counts), list(chain(*published))
        )
        if merged.end + self._lateness <= watermark:
            outputs.append((None,) * 6 + (row.row,))
            return sessions
        if merged.end <= watermark:
            merged = merged.fire("late", outputs)
        return [
            merged,
            *(session for session in sessions if session not in overlapping),
        ]
