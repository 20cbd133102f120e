"""Session windows with allowed lateness, where a late row can bridge two sessions and expired sessions are immutable.

The semantics are sequential: each row, in arrival order, merges with the unexpired sessions it overlaps, and is dropped
if the merged session has expired. A row-by-row replay would send a hot key to a single task, so the result is derived
from three invariants instead.

* A row is *fresh* if its own session interval hasn't expired on arrival. Fresh rows are never dropped, and they merge
  exactly like ordinary sessions once the already expired part of each interval is clipped.
* A *stale* row can only join the one session that spans the expiry cutoff. It may move that session's start earlier,
  but never affects a fresh row.
* A bridging row always merges exactly two sessions, so a session's bridge count is one less than the number of its rows
  that started a session.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, struct, unix_micros, when

from millrace.functions.times import (
    duration_to_micros,
    subtract_duration,
    period_index,
    plus,
)
from millrace.operators.joins import as_of_join
from millrace.operators.measures import (
    Measures,
    to_partial_columns,
    max_measure,
    min_measure,
    merge_partials,
    total,
)
from millrace.operators.rolling import running
from millrace.operators.sessions import (
    SESSION_BOUNDS,
    SESSION_END,
    SESSION_START,
    label_sessions,
    merge_sessions,
    with_initial_session_bounds,
)
from millrace.operators.sorted_groups import scan_groups
from millrace.operators.unions import union_all
from millrace.operators.watermarks import WATERMARK
from millrace.session import materialize

_SESSION_KEY = "session_key"
_SESSION_ID = "session_id"
_IS_FRESH = "_is_fresh"


def aggregate_sessions_with_lateness(
    watermarked_df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: str,
    gap: str,
    allowed_lateness: str,
    measures: Measures,
) -> DataFrame:
    """Return one row per final (never superseded) session, with its bounds, measures and ``bridge_cnt``.

    ``watermarked_df`` is the output of ``with_watermark``. A session expires once the watermark is ``allowed_lateness``
    past its end. Later rows then start a new session, so sessions of the same key may overlap.
    """
    first_unexpired_time = plus(
        subtract_duration(WATERMARK, allowed_lateness), "1 microsecond"
    )
    clipped_df = with_initial_session_bounds(watermarked_df, time, gap).withColumns(
        {
            SESSION_START: greatest(time, first_unexpired_time),
            _SESSION_KEY: struct(*keys),
            **to_partial_columns(measures),
        }
    )
    is_fresh = (col(SESSION_START) <= col(SESSION_END)).alias(_IS_FRESH)
    intervals_df = materialize(
        clipped_df.select(
            _SESSION_KEY, time, order, *SESSION_BOUNDS, is_fresh, *measures
        )
    )
    intervals_df = intervals_df.withColumn("_earliest", struct(time, order))

    session_measures = {
        **measures,
        "_earliest": min_measure("_earliest"),
        "_opener_cnt": total("_opener_cnt"),
    }
    fresh_df = _count_session_starts(intervals_df.filter(_IS_FRESH), time, order, gap)
    fresh_sessions_df = materialize(
        merge_sessions(fresh_df, [_SESSION_KEY], session_measures)
    )
    stale_df = _find_accepted_stale_rows(
        intervals_df, fresh_sessions_df, time, order, gap
    )

    return merge_partials(
        union_all(fresh_sessions_df, stale_df),
        [_SESSION_KEY, SESSION_END],
        session_measures,
    ).select(
        f"{_SESSION_KEY}.*",
        col("_earliest")[time].alias(SESSION_START),
        SESSION_END,
        *measures,
        (col("_opener_cnt") - 1).alias("bridge_cnt"),
    )


def _count_session_starts(
    fresh_df: DataFrame, time: str, order: str, gap: str
) -> DataFrame:
    """Add ``_opener_cnt``: 1 for a row that overlapped no unexpired session on arrival, otherwise 0.

    Time is bucketed by the session gap, and each row is replicated to its own bucket and both adjacent ones. Among the
    rows that arrived earlier, only two then determine overlap: the latest in the same or previous bucket and the
    earliest in the next bucket.
    """
    bucket_offset = col("_shift")
    replicated_df = fresh_df.withColumn("_shift", explode(lit([-1, 0, 1])))
    replicated_df = replicated_df.withColumn(
        "_slot", period_index(time, gap) + bucket_offset
    )
    neighbour_bounds = {
        "_end_behind": max_measure(when(bucket_offset >= 0, col(SESSION_END))),
        "_start_ahead": min_measure(when(bucket_offset < 0, col(time))),
    }
    scanned_df = running(
        replicated_df,
        [_SESSION_KEY, "_slot"],
        [order],
        neighbour_bounds,
        exclusive=True,
    ).filter(bucket_offset == 0)
    overlaps_session = (col("_end_behind") >= col(SESSION_START)) | (
        col("_start_ahead") <= col(SESSION_END)
    )
    return scanned_df.withColumn(
        "_opener_cnt", when(overlaps_session, 0).otherwise(1).cast("long")
    )


def _find_accepted_stale_rows(
    intervals_df: DataFrame,
    fresh_sessions_df: DataFrame,
    time: str,
    order: str,
    gap: str,
) -> DataFrame:
    """Return the stale rows that merged into an unexpired session, each with that session's end."""
    matched_df = _match_rows_to_sessions(intervals_df, fresh_sessions_df, order)
    # Once a session's earliest fresh row has arrived, no other fresh row can move its start.
    relevant_df = materialize(
        matched_df.filter(
            ~col(_IS_FRESH) | (col(order) <= col("_earliest_fresh")[order])
        )
    )
    start_measures = {"fresh_start": min_measure(when(col(_IS_FRESH), col(time)))}
    stale_df = materialize(
        running(relevant_df, [_SESSION_ID], [order], start_measures).filter(
            ~col(_IS_FRESH)
        )
    )

    is_in_session = col(time) >= col("fresh_start")
    extensions_df = _extend_sessions_backward(
        stale_df.filter(~is_in_session), time, order, gap
    )
    return union_all(
        stale_df.filter(is_in_session), stale_df.join(extensions_df, order, "left_semi")
    )


def _match_rows_to_sessions(
    intervals_df: DataFrame, fresh_sessions_df: DataFrame, order: str
) -> DataFrame:
    """Return the rows whose clipped start falls in a session, with that session's ID, end and earliest fresh row."""
    sessions_df = fresh_sessions_df.select(
        _SESSION_KEY, *SESSION_BOUNDS, "_earliest", col("_earliest")[order].alias(order)
    )
    session = col("version")
    matched_df = as_of_join(
        intervals_df, sessions_df, [_SESSION_KEY], SESSION_START, order
    ).withColumns(
        {
            _SESSION_ID: session[order],
            SESSION_END: session[SESSION_END],
            "_earliest_fresh": session["_earliest"],
        }
    )
    return matched_df.filter(col(SESSION_START) <= col(SESSION_END)).drop("version")


def _extend_sessions_backward(
    stale_df: DataFrame, time: str, order: str, gap: str
) -> DataFrame:
    """Given stale rows with timestamps before their session's start, return the ``order`` of those that are accepted.

    Each accepted row can bring another within the session gap, so they must be processed sequentially. The scan is
    limited to rows that would merge into the session under the best-case arrival order.
    """
    gap_micros = duration_to_micros(gap)

    def filter_accepted(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        session_start = float("inf")
        for row in rows:
            session_start = min(session_start, row.fresh_start)
            if row.row_time + gap_micros >= session_start:
                session_start = min(session_start, row.row_time)
                yield (getattr(row, order),)

    sessionized_df = label_sessions(
        with_initial_session_bounds(stale_df, time, gap), [_SESSION_ID]
    )
    candidates_df = sessionized_df.filter(
        col(SESSION_END) >= col("_earliest_fresh")[time]
    ).select(
        _SESSION_ID,
        order,
        unix_micros(time).alias("row_time"),
        unix_micros("fresh_start").alias("fresh_start"),
    )
    return scan_groups(
        candidates_df,
        [_SESSION_ID],
        [order],
        filter_accepted,
        stale_df.select(order).schema,
    )
