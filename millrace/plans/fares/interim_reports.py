"""Tip totals emitted by count-based triggers, without waiting for a window to close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions.numbers import to_cents
from millrace.operators.firing import (
    FIRING_NO,
    ROW_CNT,
    ROWS_AGO,
    get_contents_at_firings,
    filter_count_firings,
    with_row_count_measure,
    fire_every_n_rows,
)
from millrace.operators.measures import aggregate, max_measure, total
from millrace.operators.rolling import running
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import (
    END,
    START,
    aggregate_windows,
    assign_windows,
    tumbling,
)
from millrace.plans.fares.tips import DRIVER_KEY, tip_total_measures
from millrace.sources.tables import read_table
from millrace.streaming.arrival import validate_arrival_order, assign_watermarks
from millrace.streaming.firing import fire_early_and_final, fire_with_eviction
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_running_totals, track_previous_rows


def window_global_count(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, every: int = 10
) -> DataFrame:
    """Emit a driver's cumulative tips since the start of the stream at each ``every``-th fare."""
    job = StreamJob(spark, "window_global_count", run)
    reports = job.append_table("reports")
    measures = with_row_count_measure(tip_total_measures())

    def process_batch(batch: MicroBatch) -> None:
        firings = filter_count_firings(
            update_running_totals(
                batch, validate_arrival_order(batch), DRIVER_KEY, ["seq"], measures
            ),
            every,
        )
        reports.write(
            firings.select(
                "driver_id", FIRING_NO, col("seq").alias("trigger_seq"), "tip_cents"
            ),
            batch.id,
        )

    fares = job.read(data_dir, "taxi_fares").select("seq", "driver_id", "tip")
    job.each_batch(fares, process_batch, state=aggregate(fares, DRIVER_KEY, measures))
    return reports.read()


def fire_on_count(
    spark: SparkSession, data_dir: str, *, size: str = "1 day", every: int = 3
) -> DataFrame:
    """Emit a driver's running tip total per window at each ``every``-th fare, with no final firing for the rest."""
    fares = assign_windows(
        read_table(spark, data_dir, "taxi_fares"), tumbling("start_time", size)
    )
    firings = fire_every_n_rows(
        fares, [*DRIVER_KEY, START], "seq", tip_total_measures(), every
    )
    return firings.select(
        "driver_id", START, FIRING_NO, col("seq").alias("trigger_seq"), "tip_cents"
    )


def fire_early(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 day",
    every: int = 5,
    max_delay: str | None = None,
) -> DataFrame:
    """Emit a driver's tips per window, firing early at each ``every``-th streamed fare and again on window close.

    By default, windows close at the end of the input. Set ``max_delay`` to close them while the stream runs; fares
    whose window has closed then go to ``late_fares``.
    """
    job = StreamJob(spark, "fire_early", run)
    reports = job.append_table("reports")
    late_fares = job.append_table("late_fares")
    windows = tumbling("start_time", size)

    def process_batch(batch: MicroBatch) -> None:
        fares, watermark = assign_watermarks(batch, "start_time", max_delay)
        fares = batch.cache(assign_windows(fares, windows))
        late_fares.write(
            fares.filter(is_window_expired()).select(batch.rows.columns), batch.id
        )
        firings = fire_early_and_final(
            batch, fares, DRIVER_KEY, "seq", tip_total_measures(), every, watermark
        )
        reports.write(
            firings.withColumnRenamed(ROW_CNT, "fare_cnt").drop(END), batch.id
        )

    fare_stream = job.read(data_dir, "taxi_fares").select(
        "seq", "driver_id", "start_time", "tip"
    )
    job.each_batch(
        fare_stream,
        process_batch,
        closes=True,
        state=aggregate_windows(
            fare_stream,
            DRIVER_KEY,
            windows,
            with_row_count_measure(tip_total_measures()),
        ),
    )
    return reports.read()


def evict_after(
    spark: SparkSession, data_dir: str, *, every: int = 3, keep: int = 2
) -> DataFrame:
    """Sum a driver's tips in overlapping count windows: fire each ``every`` fares, then retain the last ``keep``.

    ``after_cents`` is the sum when eviction runs after aggregation, so it includes the evicted fares.
    ``before_cents`` is the sum when eviction runs first, so it covers only the retained fares.
    """
    fares = running(
        read_table(spark, data_dir, "taxi_fares"),
        DRIVER_KEY,
        ["seq"],
        with_row_count_measure({}),
    )
    return _aggregate_tips_with_eviction(
        get_contents_at_firings(fares, every, keep), keep
    )


def evict_after_live(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    every: int = 3,
    keep: int = 2,
) -> DataFrame:
    """Compute ``evict_after`` on the fare stream, emitting each count window as soon as its last fare arrives."""
    job = StreamJob(spark, "evict_after_live", run)
    reports = job.append_table("reports")

    def process_batch(batch: MicroBatch) -> None:
        window_contents = fire_with_eviction(batch, DRIVER_KEY, "seq", every, keep)
        reports.write(_aggregate_tips_with_eviction(window_contents, keep), batch.id)

    fares = job.read(data_dir, "taxi_fares").select("seq", "driver_id", "tip")
    job.each_batch(
        fares,
        process_batch,
        state=track_previous_rows(fares, DRIVER_KEY, ["seq"], every + keep),
    )
    return reports.read()


def _aggregate_tips_with_eviction(window_contents: DataFrame, keep: int) -> DataFrame:
    measures = {
        "trigger_seq": max_measure(when(col(ROWS_AGO) == 0, col("seq"))),
        "after_cents": total(to_cents("tip")),
        "before_cents": total(when(col(ROWS_AGO) < keep, to_cents("tip")).otherwise(0)),
    }
    return aggregate(window_contents, [*DRIVER_KEY, FIRING_NO], measures).filter(
        col("trigger_seq").isNotNull()
    )
