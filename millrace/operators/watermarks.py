"""Per-row watermarks, and checks for out-of-order rows and expired windows.

Spark's built-in watermark advances once per micro-batch, so which rows count as late depends on the batch boundaries.
Here, a row's watermark is the maximum event time of all rows that arrived before it, minus the allowed delay. This
gives the same result in a live run, a restart and a backfill.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.functions.times import duration_to_micros, plus
from millrace.operators.blocks import BlockPartitioner
from millrace.operators.measures import Measures, max_measure
from millrace.operators.windows import END

WATERMARK = "watermark_time"


def max_event_time_measures(time: str, inputs: Sequence[Column] = ()) -> Measures:
    """Return a max event time measure, in epoch microseconds, per input, or a single one if ``inputs`` is empty."""
    conditions = inputs or [lit(True)]
    return {
        f"_clock_{index}": max_measure(when(condition, unix_micros(time)))
        for index, condition in enumerate(conditions)
    }


def with_watermark(
    df: DataFrame,
    time: str,
    order: str,
    delay: str = "0 seconds",
    *,
    per: Sequence[str] = (),
    inputs: Sequence[Column] = (),
    clocks_before: dict[str, int | None] | None = None,
    row_total: int | None = None,
) -> DataFrame:
    """Add ``watermark_time``, which is null until an earlier row has a non-null event time.

    Args:
        order: The column that defines arrival order.
        per: Columns that partition the rows into independent feeds, each with its own watermark.
        inputs: Conditions that identify each input of a join. The slowest input determines the watermark.
        clocks_before: The values of ``max_event_time_measures`` over rows that arrived before all of ``df``.
        row_total: The row count, if already known.
    """
    measures = max_event_time_measures(time, inputs)
    max_event_times = [
        greatest(name, lit((clocks_before or {}).get(name))) for name in measures
    ]
    slowest_input_time = reduce(
        lambda acc, x: when(acc < x, acc).when(acc >= x, x), max_event_times
    )
    with_max_times = BlockPartitioner.sample(df, per, [order], row_total).running(
        df, measures, exclusive=True
    )
    return with_max_times.withColumn(
        WATERMARK, timestamp_micros(slowest_input_time - duration_to_micros(delay))
    ).drop(*measures)


def is_behind_watermark(time: str, watermark: Column | None = None) -> Column:
    """Return whether a row is out of order, with an event time strictly before its watermark. Never null."""
    return coalesce(col(time) < _resolve_watermark(watermark), lit(False))


def is_window_expired(
    allowed_lateness: str = "0 seconds", watermark: Column | None = None
) -> Column:
    """Return whether a row's watermark is at least ``allowed_lateness`` past the end of its window. Never null."""
    return coalesce(
        plus(END, allowed_lateness) <= _resolve_watermark(watermark), lit(False)
    )


def _resolve_watermark(watermark: Column | None) -> Column:
    return col(WATERMARK) if watermark is None else watermark
