"""Windowed reconciliation of the ride and fare streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from millrace.functions.times import subtract_duration
from millrace.operators.measures import aggregate, row_count
from millrace.operators.unions import INPUT, connect, select_input
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import WINDOW_BOUNDS, START, assign_windows, tumbling
from millrace.streaming.arrival import merge_feeds_with_watermark
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.windows import buffer_until_window_closed

_FEEDS = ("start", "fare")


def _find_count_mismatches(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    counts = {f"{feed}_cnt": row_count(col(INPUT) == feed) for feed in _FEEDS}
    return aggregate(rows, [*group, "ride_id"], counts).filter(
        col("start_cnt") != col("fare_cnt")
    )


def ride_fare_discrepancies(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 hour",
    start_delay: str = "20 seconds",
    fare_delay: str = "0 seconds",
    compare: Callable[[DataFrame, Sequence[str]], DataFrame] = _find_count_mismatches,
) -> DataFrame:
    """Emit the rides whose START and fare counts differ, per driver and window, when the window closes.

    The slower feed determines the watermark, and late rows are written to ``late_starts`` and ``late_fares``.
    ``compare(rows, group)`` receives all rows of the closed windows, with each full record in the ``start`` or ``fare``
    struct, and the names of the grouping columns that identify a driver and window.
    """
    job = StreamJob(spark, "ride_fare_discrepancies", run)
    discrepancies_table = job.append_table("discrepancies")
    late_tables = {feed: job.append_table(f"late_{feed}s") for feed in _FEEDS}

    def process_batch(batch: MicroBatch) -> None:
        watermarked, watermark = merge_feeds_with_watermark(
            batch, _FEEDS, "complete_until"
        )
        rows = batch.cache(assign_windows(watermarked, tumbling("time", size)))
        for feed, table in late_tables.items():
            table.write(select_input(rows.filter(is_window_expired()), feed), batch.id)
        on_time_rows = rows.filter(~is_window_expired()).select(
            "driver_id", "ride_id", *WINDOW_BOUNDS, INPUT, *_FEEDS
        )
        discrepancies_table.write(
            compare(
                buffer_until_window_closed(batch, on_time_rows, watermark),
                ["driver_id", START],
            ),
            batch.id,
        )

    starts = job.read(data_dir, "taxi_rides").filter("is_start")
    fares = job.read(data_dir, "taxi_fares")
    time_cols = {
        "time": coalesce("start.event_time", "fare.start_time"),
        "complete_until": coalesce(
            subtract_duration("start.event_time", start_delay),
            subtract_duration("fare.start_time", fare_delay),
        ),
    }
    feeds = connect(
        ["seq", "driver_id", "ride_id"], start=starts, fare=fares
    ).withColumns(time_cols)
    job.each_batch(feeds.filter(col("time").isNotNull()), process_batch, closes=True)
    return discrepancies_table.read()
