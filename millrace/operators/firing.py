"""Window triggers: fire after a number of rows, when the watermark passes, and again for late rows.

``group`` lists the columns that identify a window. Omit the window bounds to get one global window per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence, when

from millrace.functions.numbers import floor_div
from millrace.functions.times import subtract_duration, period_index
from millrace.operators.measures import (
    Measures,
    aggregate,
    to_partial_columns,
    max_measure,
    min_measure,
    merge_partials,
    measures_for_partials,
    row_count,
)
from millrace.operators.rolling import running
from millrace.operators.skew import broadcast_if_small
from millrace.operators.unions import union_all
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import WINDOW_BOUNDS, END, assign_windows, tumbling
from millrace.session import materialize

FIRING_NO = "firing_no"
FIRING_KIND = "firing_kind"
LATE_ORDER = "late_order"
ROW_CNT = "row_cnt"
ROWS_AGO = "rows_ago"


def with_row_count_measure(measures: Measures) -> Measures:
    """Return the measures plus ``row_cnt``, which count triggers depend on."""
    return {ROW_CNT: row_count(), **measures}


def filter_count_firings(totals_df: DataFrame, every_n: int) -> DataFrame:
    """Keep the rows where ``row_cnt`` is a multiple of ``every_n`` and number them in ``firing_no``."""
    return totals_df.withColumn(FIRING_NO, _next_firing_number(every_n)).filter(
        col(FIRING_NO) * every_n == col(ROW_CNT)
    )


def fire_every_n_rows(
    df: DataFrame, group: Sequence[str], order: str, measures: Measures, every_n: int
) -> DataFrame:
    """Return every ``every_n``-th row of each window with its cumulative measures. Leftover rows never fire."""
    return filter_count_firings(
        running(df, group, [order], with_row_count_measure(measures)), every_n
    )


def aggregate_count_windows(
    df: DataFrame, group: Sequence[str], order: str, measures: Measures, size: int
) -> DataFrame:
    """Aggregate each group in tumbling count windows of ``size`` rows, like a window that is purged on every firing.

    Returns one row per window, with its measures and the group's ``row_cnt`` at its last row. The last window may be
    incomplete; use ``filter_count_firings`` to keep only complete ones.
    """
    return aggregate_numbered_count_windows(
        running(df, group, [order], with_row_count_measure({})), group, measures, size
    )


def aggregate_numbered_count_windows(
    numbered_df: DataFrame, group: Sequence[str], measures: Measures, size: int
) -> DataFrame:
    """Like ``aggregate_count_windows``, for rows that already have their row number within the group in ``row_cnt``."""
    partials_df = numbered_df.withColumns(
        {**to_partial_columns(measures), FIRING_NO: _next_firing_number(size)}
    )
    return merge_partials(
        partials_df, [*group, FIRING_NO], {ROW_CNT: max_measure(ROW_CNT), **measures}
    ).drop(FIRING_NO)


def get_contents_at_firings(
    numbered_df: DataFrame, every_n: int, keep_last: int
) -> DataFrame:
    """Return the contents at each firing of a window that fires every ``every_n`` rows and retains ``keep_last`` rows.

    ``numbered_df`` must have the row number within the window in ``row_cnt``. The result has one row per input row and
    firing, with ``firing_no`` and ``rows_ago``, which is 0 for the triggering row. A function applied before eviction
    sees all these rows; one applied after eviction sees those with ``rows_ago`` below ``keep_last``. A firing with no
    row at ``rows_ago`` 0 hasn't happened yet.
    """
    last_firing = floor_div(col(ROW_CNT) + keep_last - 1, every_n) + 1
    contents_df = numbered_df.withColumn(
        FIRING_NO, explode(sequence(_next_firing_number(every_n), last_firing))
    )
    return contents_df.withColumn(ROWS_AGO, col(FIRING_NO) * every_n - col(ROW_CNT))


def fire_at_close(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: str,
    size: str,
    delay: str,
    measures: Measures,
) -> DataFrame:
    """Aggregate the tumbling windows closed by the watermark, using only the rows that arrived before they closed.

    ``fired_seq`` is the ``order`` of the first row, across all keys, that is at least ``delay`` past the window end.
    It is computed from one row per window, which avoids sorting the input rows.
    """
    windowed_df = assign_windows(df, tumbling(time, size)).withColumn(
        "_end_no", period_index(END, size)
    )
    triggers_df = windowed_df.select(
        period_index(subtract_duration(time, delay), size).alias("_end_no"), order
    )
    first_triggers_df = aggregate(
        union_all(triggers_df, windowed_df.select("_end_no")),
        ["_end_no"],
        {order: min_measure(order)},
    )
    # A row that closes a window also closes all earlier ones, so take the running minimum in reverse time order.
    reversed_df = materialize(first_triggers_df.withColumn("_age", -col("_end_no")))
    firings_df = running(
        reversed_df, [], ["_age"], {"fired_seq": min_measure(order)}
    ).select("_end_no", "fired_seq")
    joined_df = windowed_df.join(broadcast_if_small(materialize(firings_df)), "_end_no")
    return aggregate(
        joined_df.filter(col(order) < col("fired_seq")),
        [*keys, *WINDOW_BOUNDS, "fired_seq"],
        measures,
    )


def fire_with_lateness(
    watermarked_df: DataFrame,
    keys: Sequence[str],
    windows: Column,
    order: str,
    allowed_lateness: str,
    measures: Measures,
) -> DataFrame:
    """Return every firing of windows that accept rows for ``allowed_lateness`` after they close.

    ``watermarked_df`` is the output of ``with_watermark``. A window fires once as ``on_time`` over its on-time rows,
    if it has any, and again as ``late`` for each accepted late row, over all rows so far.
    """
    group = [*keys, *WINDOW_BOUNDS]
    increments_df = compute_window_increments(
        assign_windows(watermarked_df, windows),
        group,
        order,
        allowed_lateness,
        measures,
    )
    firings_df = running(
        materialize(increments_df),
        group,
        [LATE_ORDER],
        {FIRING_NO: row_count(), **measures_for_partials(measures)},
    )
    return firings_df.select(*group, FIRING_NO, firing_kind(), *measures)


def compute_window_increments(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    allowed_lateness: str,
    measures: Measures,
) -> DataFrame:
    """Return one partial aggregate per window for on-time rows, and one per accepted late row with ``late_order``."""
    late_order = when(is_window_expired(), col(order)).alias(LATE_ORDER)
    return aggregate(
        df.filter(~is_window_expired(allowed_lateness)), [*group, late_order], measures
    )


def firing_kind() -> Column:
    """Label a row from ``compute_window_increments`` as an ``on_time`` or ``late`` firing."""
    return (
        when(col(LATE_ORDER).isNull(), "on_time").otherwise("late").alias(FIRING_KIND)
    )


def _next_firing_number(every_n: int) -> Column:
    """Return the number of the first firing that includes the row at ``row_cnt``."""
    if every_n < 1:
        raise ValueError(f"A window can't fire every {every_n} rows")
    return floor_div(col(ROW_CNT) - 1, every_n) + 1
