"""Session windows: each row opens a time interval, and overlapping or adjacent intervals are merged per key.

The built-in ``session_window`` sorts all rows of a key in one task. Here, intervals that share an anchor timestamp are
merged first by a regular aggregation with a map-side combine. That leaves each key with at most two partial sessions
per gap of elapsed time, regardless of its row count, and only those partial sessions are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    timestamp_micros,
    unix_micros,
)

from millrace.functions.times import duration_to_micros
from millrace.operators.measures import (
    Measures,
    to_partial_columns,
    max_measure,
    min_measure,
    merge_partials,
)
from millrace.operators.skew import join_on_group

SESSION_START = "session_start"
SESSION_END = "session_end"
SESSION_BOUNDS = (SESSION_START, SESSION_END)

_ANCHOR = "_anchor"
_SESSION_NO = "_session_no"


def with_initial_session_bounds(
    df: DataFrame, time: str, gap: str | Column
) -> DataFrame:
    """Add the bounds of each row's single-row session. Rows with a null time or a negative gap are dropped.

    ``gap`` is a duration string, or a column with a per-row gap in microseconds.
    """
    end = timestamp_micros(
        unix_micros(time) + (duration_to_micros(gap) if isinstance(gap, str) else gap)
    )
    intervals = df.filter(col(time).isNotNull()).withColumns(
        {SESSION_START: col(time), SESSION_END: end}
    )
    return intervals.filter(col(SESSION_START) <= col(SESSION_END))


def aggregate_sessions(
    df: DataFrame, keys: Sequence[str], time: str, gap: str | Column, measures: Measures
) -> DataFrame:
    """Return the bounds and measures for each key and session. Rows exactly ``gap`` apart share a session."""
    return merge_sessions(
        with_initial_session_bounds(df, time, gap).withColumns(
            to_partial_columns(measures)
        ),
        keys,
        measures,
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge overlapping or adjacent partial sessions, each of which has bounds and measure columns."""
    partial_sessions = _number_partial_sessions(sessions, keys, measures)
    return merge_partials(
        partial_sessions, [*keys, _SESSION_NO], _with_bound_measures(measures)
    ).drop(_SESSION_NO)


def label_sessions(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each row's interval with the bounds of the session it belongs to."""
    session_window = Window.partitionBy(*keys, _SESSION_NO)
    bounds = _number_partial_sessions(intervals, keys, {}).select(
        *keys,
        _ANCHOR,
        F.min(SESSION_START).over(session_window).alias(SESSION_START),
        F.max(SESSION_END).over(session_window).alias(SESSION_END),
    )
    anchored = intervals.withColumn(_ANCHOR, _anchor()).drop(*SESSION_BOUNDS)
    return join_on_group(anchored, bounds, [*keys, _ANCHOR]).drop(_ANCHOR)


def _anchor() -> Column:
    """Return a time in the interval: its end, rounded down to a multiple of the largest power of two <= its length."""
    end = unix_micros(SESSION_END)
    length = greatest(end - unix_micros(SESSION_START), lit(1))
    return end - pmod(end, F.pow(2, floor(log2(length))).cast("long"))


def _with_bound_measures(measures: Measures) -> Measures:
    return {
        SESSION_START: min_measure(SESSION_START),
        SESSION_END: max_measure(SESSION_END),
        **measures,
    }


def _number_partial_sessions(
    intervals: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    partial_sessions = merge_partials(
        intervals.withColumn(_ANCHOR, _anchor()),
        [*keys, _ANCHOR],
        _with_bound_measures(measures),
    )
    key_window = Window.partitionBy(*keys).orderBy(SESSION_START, _ANCHOR)
    previous_max_end = F.max(SESSION_END).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_no = count_if("_follows_pause").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partial_sessions.withColumn(
        "_follows_pause", col(SESSION_START) > previous_max_end
    ).withColumn(_SESSION_NO, session_no)
