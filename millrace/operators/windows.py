"""Time window assigners and windowed aggregations.

A window assigner is a ``struct<start, end>`` column holding a half-open interval, or null if the row is in no window.
To assign a row to multiple custom windows, pass ``F.explode`` of an array of such structs.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    lit,
    pmod,
    reduce,
    sort_array,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    window,
)

from millrace.functions.numbers import floor_div
from millrace.functions.times import (
    duration_to_micros,
    subtract_duration,
    utc_date,
    utc_midnight,
)
from millrace.operators.blocks import BlockPartitioner
from millrace.operators.measures import Accumulator, Measures, aggregate, merge_partials

START = "window_start"
END = "window_end"
WINDOW_BOUNDS = (START, END)

_REDUCE_CHUNK_ROWS = 4096


def tumbling(time: str, size: str, offset: str = "0 seconds") -> Column:
    """Return tumbling windows aligned to the epoch plus ``offset``. An offset of -8 hours aligns days to UTC+8."""
    return sliding(time, size, size, offset)


def sliding(time: str, size: str, slide: str, offset: str = "0 seconds") -> Column:
    """Return windows of ``size`` that start every ``slide``. They overlap, or leave gaps if ``slide`` is longer."""
    size_micros = duration_to_micros(size)
    slide_micros = duration_to_micros(slide)
    if size_micros <= 0 or slide_micros <= 0:
        raise ValueError(
            f"A window's size and slide must be positive, got {size!r} and {slide!r}"
        )
    offset_micros = duration_to_micros(offset) % slide_micros
    if slide_micros <= size_micros:
        return window(
            time,
            f"{size_micros} microseconds",
            f"{slide_micros} microseconds",
            f"{offset_micros} microseconds",
        )
    elapsed = pmod(unix_micros(time) - offset_micros, lit(slide_micros))
    start = unix_micros(time) - elapsed
    return when(
        elapsed < size_micros,
        between(timestamp_micros(start), timestamp_micros(start + size_micros)),
    )


def calendar_months(time: str) -> Column:
    """Return windows that cover UTC calendar months."""
    first_day = trunc(utc_date(time), "month")
    return when(
        col(time).isNotNull(),
        between(utc_midnight(first_day), utc_midnight(add_months(first_day, 1))),
    )


def between(start: Column, end: Column) -> Column:
    """Return the window from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def result_time(end: str = END) -> Column:
    """Return the event time of a window's result: the window's last millisecond, so the result stays inside it."""
    return subtract_duration(end, "1 millisecond")


def assign_windows(df: DataFrame, windows: Column) -> DataFrame:
    """Return one row per input row and window, with ``window_start`` and ``window_end``. Also works on streams."""
    return flatten_window(with_window(df, windows))


def aggregate_windows(
    df: DataFrame, keys: Sequence[str], windows: Column, measures: Measures
) -> DataFrame:
    """Return the bounds and measures for each key and non-empty window. Also works on streams, and without keys."""
    results = aggregate(with_window(df, windows), [*keys, "window"], measures)
    return flatten_window(results).select(*keys, *WINDOW_BOUNDS, *measures)


def accumulate_windows(
    df: DataFrame, keys: Sequence[str], windows: Column, accumulator: Accumulator
) -> DataFrame:
    """Apply a user-defined aggregate per key and window. Its ``finish`` columns may also use the keys and bounds."""
    result_columns = [column.alias(name) for name, column in accumulator.finish.items()]
    return aggregate_windows(df, keys, windows, accumulator.measures).select(
        *keys, *WINDOW_BOUNDS, *result_columns
    )


def aggregate_sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Measures,
    size: str,
    slide: str,
    offset: str = "0 seconds",
) -> DataFrame:
    """Aggregate like ``aggregate_windows``, optimized for heavily overlapping windows.

    Rows are pre-aggregated into non-overlapping panes, so only the panes are replicated to each window.
    """
    panes = aggregate_windows(
        df, keys, tumbling(time, pane_size(size, slide), offset), measures
    )
    return merge_partials(
        assign_windows(panes, sliding(START, size, slide, offset)),
        [*keys, *WINDOW_BOUNDS],
        measures,
    )


def pane_size(size: str, slide: str) -> str:
    """Return the longest duration that evenly divides both ``size`` and ``slide``."""
    return (
        f"{math.gcd(duration_to_micros(size), duration_to_micros(slide))} microseconds"
    )


def reduce_windows(
    df: DataFrame,
    keys: Sequence[str],
    windows: Column,
    order: str,
    record: Column,
    combine: Callable[[Column, Column], Column],
    *,
    chunk_rows: int = _REDUCE_CHUNK_ROWS,
) -> DataFrame:
    """Reduce each window's records, in order, to a single ``record`` of the same type.

    ``combine(earlier, later)`` must be associative but need not be commutative. Records are reduced per chunk of
    ``chunk_rows`` rows, then per block, then per window, to avoid collecting a whole window into one array.
    """
    group_columns = [*keys, *WINDOW_BOUNDS]
    windowed = assign_windows(df, windows).select(
        *group_columns, order, record.alias("record")
    )
    partitioner = BlockPartitioner.sample(windowed, group_columns, [order])
    row_number = F.row_number().over(
        Window.partitionBy(*partitioner.group).orderBy(order)
    )
    reduced = partitioner.distribute(partitioner.assign(windowed)).withColumn(
        "_chunk", floor_div(row_number, chunk_rows)
    )

    records = col("records")
    reduce_expr = reduce(F.slice(records, 2, F.size(records)), records[0], combine)
    for level_keys in (
        [*partitioner.group, "_chunk"],
        partitioner.group,
        group_columns,
    ):
        sorted_records = sort_array(collect_list(struct(order, "record")))["record"]
        collected = reduced.groupBy(*level_keys).agg(
            F.min(order).alias(order), sorted_records.alias("records")
        )
        reduced = collected.select(*level_keys, order, reduce_expr.alias("record"))
    return reduced.drop(order)


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    windows: Column,
    process_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply a function that needs all rows of a window and may return any number of rows for it.

    ``process_fn(df, group_columns)`` receives every row with its key and window bounds, and the names of those
    columns. It should use DataFrame operations over ``group_columns``, so that a window is never collected in one
    place. Logic that requires plain Python can pass both arguments to ``scan_groups``.
    """
    return process_fn(assign_windows(df, windows), [*keys, *WINDOW_BOUNDS])


def with_window(df: DataFrame, windows: Column) -> DataFrame:
    """Assign windows, keeping the bounds in the ``window`` struct that Spark uses to evict streaming state."""
    return df.withColumn("window", windows).filter(col("window").isNotNull())


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    return df.withColumns({START: col("window.start"), END: col("window.end")}).drop(
        "window"
    )
