"""Count-based, early and late window firings, with state carried across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, unix_micros, when

from millrace.functions.numbers import floor_div
from millrace.functions.times import instant
from millrace.operators.firing import (
    FIRING_KIND,
    FIRING_NO,
    LATE_ORDER,
    ROW_CNT,
    get_contents_at_firings,
    filter_count_firings,
    with_row_count_measure,
    firing_kind,
    aggregate_numbered_count_windows,
    compute_window_increments,
)
from millrace.operators.joins import join_connected_inputs
from millrace.operators.measures import (
    Measures,
    aggregate,
    max_measure,
    merge_partials,
    measures_for_partials,
    row_count,
)
from millrace.operators.rolling import running
from millrace.operators.skew import join_on_group
from millrace.operators.unions import INPUT, union_all
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import WINDOW_BOUNDS, END, START, assign_windows
from millrace.streaming.arrival import SEQ, validate_arrival_order, assign_watermarks
from millrace.streaming.job import StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_running_totals
from millrace.streaming.tables import AppendTable
from millrace.streaming.timers import to_watermark_timestamp
from millrace.streaming.windows import close_windows


def fire_count_windows(
    batch: MicroBatch,
    keys: Sequence[str],
    order_col: str,
    measures: Measures,
    size: int,
) -> DataFrame:
    """Aggregate the count windows of ``size`` rows that this batch completes.

    ``batch.state`` must hold the last ``size`` rows per key from ``track_previous_rows``.
    """
    completed_counts_df = batch.state.groupBy(*keys).agg(
        (floor_div(F.max(ROW_CNT), size) * size).alias("_complete")
    )
    open_windows_df = join_on_group(batch.state, completed_counts_df, keys).filter(
        col(ROW_CNT) > col("_complete")
    )
    numbered_df = union_all(number_rows(batch, keys, order_col), open_windows_df)
    return filter_count_firings(
        aggregate_numbered_count_windows(numbered_df, keys, measures, size), size
    )


def fire_with_eviction(
    batch: MicroBatch,
    keys: Sequence[str],
    order_col: str,
    fire_every: int,
    max_rows: int,
) -> DataFrame:
    """Return the window contents at each of this batch's firings, as in ``get_contents_at_firings``.

    ``batch.state`` must hold the last ``fire_every + max_rows`` rows per key from ``track_previous_rows``.
    """
    numbered_df = batch.cache(number_rows(batch, keys, order_col))
    firings_df = filter_count_firings(numbered_df, fire_every).select(*keys, FIRING_NO)
    contents_df = get_contents_at_firings(
        union_all(numbered_df, batch.state), fire_every, max_rows
    )
    return join_on_group(contents_df, firings_df, firings_df.columns, "left_semi")


def number_rows(batch: MicroBatch, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add a per-key ``row_cnt`` to the batch's rows, continuing from the ``track_previous_rows`` state."""
    df = validate_arrival_order(batch)
    return running(
        df,
        keys,
        [order_col],
        with_row_count_measure({}),
        start=aggregate(batch.state, keys, {ROW_CNT: max_measure(ROW_CNT)}),
    )


def fire_early_and_final(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Measures,
    fire_every: int,
    watermark: int | None,
) -> DataFrame:
    """Emit an ``early`` result every ``fire_every`` rows of a window, and a ``final`` result when it closes.

    Each result has ``firing_no``, ``firing_kind``, ``row_cnt`` and the window's running totals. ``df`` must hold all
    rows of the batch, with watermarks and windows assigned, and ``batch.state`` their per-window totals for
    ``with_row_count_measure(measures)``. Once a row is late for its window, so are all subsequent rows in that window,
    and none of them affects a result.
    """
    group_cols = [*keys, *WINDOW_BOUNDS]
    measures = with_row_count_measure(measures)
    early_df = filter_count_firings(
        update_running_totals(batch, df, group_cols, [order_col], measures).filter(
            ~is_window_expired()
        ),
        fire_every,
    )
    partials_df = aggregate(df.filter(~is_window_expired()), group_cols, measures)
    closed_df = merge_partials(
        batch.wait_for("open_windows", partials_df, unix_micros(END), watermark),
        group_cols,
        measures,
    )
    final_df = closed_df.withColumn(FIRING_NO, floor_div(col(ROW_CNT), fire_every) + 1)
    firings_df = union_all(
        early_df.withColumn(FIRING_KIND, lit("early")),
        final_df.withColumn(FIRING_KIND, lit("final")),
    )
    return firings_df.select(*group_cols, FIRING_NO, FIRING_KIND, *measures)


def fire_on_time_and_late(
    job: StreamJob,
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Column,
    measures: Measures,
    *,
    delay: str,
    allowed_lateness: str,
    table: str,
) -> AppendTable:
    """Append on-time and late firings, as defined by ``fire_with_lateness``, to ``table`` as they occur.

    A closed window's totals stay in the state store until its allowed lateness has also elapsed.
    """
    group_cols = [*keys, *WINDOW_BOUNDS]
    running_measures = {FIRING_NO: row_count(), **measures_for_partials(measures)}

    def get_ready_increments(batch: MicroBatch) -> DataFrame:
        watermarked_df, watermark = assign_watermarks(batch, time, delay)
        windowed_df = assign_windows(watermarked_df, windows)
        increments_df = batch.cache(
            compute_window_increments(
                windowed_df, group_cols, SEQ, allowed_lateness, measures
            )
        )
        is_late = col(LATE_ORDER).isNotNull()
        closed_df = close_windows(
            batch,
            increments_df.filter(~is_late).drop(LATE_ORDER),
            keys,
            measures,
            watermark,
        )
        return union_all(closed_df, increments_df.filter(is_late))

    def write_firings(batch: MicroBatch) -> None:
        firings_df = update_running_totals(
            batch, batch.rows, group_cols, [LATE_ORDER], running_measures
        )
        output_table.write(
            firings_df.select(*keys, START, FIRING_NO, firing_kind(), *measures),
            batch.id,
        )

    ready_df = job.relay(stream, get_ready_increments, closes=True)
    output_table = job.append_table(table)
    # A closed window's end is never ahead of the watermark, so watermarking on it does not drop any accepted row.
    timestamped_df = ready_df.withColumn(
        "_closed_at", to_watermark_timestamp(unix_micros(END))
    )
    expiring_df = timestamped_df.withWatermark("_closed_at", allowed_lateness)
    job.each_batch(
        ready_df,
        write_firings,
        state=aggregate(expiring_df, [*group_cols, "_closed_at"], running_measures),
    )
    return output_table


def join_on_time_and_late(
    batch: MicroBatch,
    connected_df: DataFrame,
    keys: Sequence[str],
    allowed_lateness: str,
    watermark: int | None,
) -> DataFrame:
    """Join ``left`` and ``right`` rows per window, given accepted rows with their windows assigned.

    Returns all pairs for windows that close in this batch, plus the pairs that late rows add to already closed windows.
    """
    group_cols = [*keys, *WINDOW_BOUNDS]
    is_unpaired = col("_is_unpaired")
    is_closed = is_window_expired(watermark=instant(watermark)) | batch.is_last
    combined_df = batch.cache(
        batch.with_held("accepting", connected_df.withColumn("_is_unpaired", lit(True)))
    )
    unexpired_df = combined_df.filter(
        ~is_window_expired(allowed_lateness, instant(watermark))
    )
    batch.hold("accepting", unexpired_df.withColumn("_is_unpaired", ~is_closed))

    # Pass 1 joins unpaired left rows to all right rows. Pass 2 joins the remaining left rows to unpaired right rows.
    first_pass = array(lit(1))
    second_pass = array(lit(2))
    left_passes = when(is_unpaired, first_pass).otherwise(second_pass)
    right_passes = when(is_unpaired, concat(first_pass, second_pass)).otherwise(
        first_pass
    )
    join_pass = explode(when(col(INPUT) == "left", left_passes).otherwise(right_passes))
    return join_connected_inputs(
        combined_df.filter(is_closed).withColumn("_meeting", join_pass),
        [*group_cols, "_meeting"],
    ).drop("_meeting")
