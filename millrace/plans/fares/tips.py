"""Windowed and running tip totals per driver."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    row_number,
    unix_micros,
    unix_millis,
)

from millrace.functions.numbers import to_cents
from millrace.operators.firing import ROW_CNT, with_row_count_measure
from millrace.operators.measures import (
    Measures,
    aggregate,
    first_row,
    max_measure,
    last_row,
    total,
)
from millrace.operators.ranking import RANK, descending_order, top_k
from millrace.operators.rolling import first_per_key, running
from millrace.operators.watermarks import is_behind_watermark, is_window_expired
from millrace.operators.windows import (
    WINDOW_BOUNDS,
    END,
    START,
    aggregate_windows,
    assign_windows,
    result_time,
    tumbling,
)
from millrace.session import resolve_output_dir
from millrace.sources.parquet_folders import write_table
from millrace.sources.tables import read_table
from millrace.streaming.arrival import route_late_rows, assign_watermarks
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import track_previous_rows
from millrace.streaming.windows import close_windows

DRIVER_KEY = ["driver_id"]


def tip_total_measures() -> Measures:
    """Return a measure that sums tips as ``tip_cents``."""
    return {"tip_cents": total(to_cents("tip"))}


def top_tips_per_window(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 minute",
    delay: str = "0 seconds",
) -> DataFrame:
    """Emit the driver with the highest tip total in each window of the fare stream, once, when the window closes.

    Fares that arrive after their window has closed are dropped. The lowest driver id wins ties.
    """
    job = StreamJob(spark, "top_tips_per_window", run)
    winners = job.append_table("winners")

    def process_batch(batch: MicroBatch) -> None:
        fares, watermark = assign_watermarks(batch, "start_time", delay)
        on_time_fares = assign_windows(fares, tumbling("start_time", size)).filter(
            ~is_window_expired()
        )
        sums = close_windows(
            batch,
            aggregate(
                on_time_fares, [*DRIVER_KEY, *WINDOW_BOUNDS], tip_total_measures()
            ),
            DRIVER_KEY,
            tip_total_measures(),
            watermark,
        )
        top_drivers = top_k(sums, [END], descending_order("tip_cents", "driver_id"), 1)
        winners.write(
            top_drivers.select(
                unix_millis(END).alias("window_end_ms"), "driver_id", "tip_cents"
            ),
            batch.id,
        )

    job.each_batch(
        job.read(data_dir, "taxi_fares").select(
            "seq", "driver_id", "start_time", "tip"
        ),
        process_batch,
        closes=True,
    )
    return winners.read()


def tips_with_late_output(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 minute",
    delay: str = "0 seconds",
) -> DataFrame:
    """Sum each driver's tips per window on the fare stream, and route out-of-order fares to ``late_fares``.

    A fare behind the watermark is treated as late even if its window is still open.
    """
    job = StreamJob(spark, "tips_with_late_output", run)
    tip_sums = job.append_table("tip_sums")
    late_fares = job.append_table("late_fares")

    def process_batch(batch: MicroBatch) -> None:
        fares, watermark = assign_watermarks(batch, "start_time", delay)
        on_time_fares = route_late_rows(
            batch, fares, is_behind_watermark("start_time"), late_fares
        )
        partials = aggregate_windows(
            on_time_fares,
            DRIVER_KEY,
            tumbling("start_time", size),
            tip_total_measures(),
        )
        sums = close_windows(
            batch, partials, DRIVER_KEY, tip_total_measures(), watermark
        )
        window_last_ms = unix_millis(result_time()).alias("window_last_ms")
        tip_sums.write(sums.select("driver_id", window_last_ms, "tip_cents"), batch.id)

    job.each_batch(job.read(data_dir, "taxi_fares"), process_batch, closes=True)
    return tip_sums.read()


def rolling_tip_sum(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the driver's running tip total for each fare, with the ride id and payment type of their first fare."""
    fares = running(
        read_table(spark, data_dir, "taxi_fares"),
        DRIVER_KEY,
        ["seq"],
        _tip_and_first_fare_measures(),
    )
    output_path = f"{resolve_output_dir(spark, 'rolling_tip_sum', output)}/running_tips"
    return write_table(
        fares.select("seq", "driver_id", "tip_cents", *_first_fare_columns()),
        output_path,
    )


def window_sum(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour"
) -> DataFrame:
    """Sum each driver's tips per window, with the ride id and payment type of the window's first fare to arrive."""
    fares = read_table(spark, data_dir, "taxi_fares")
    sums = aggregate_windows(
        fares, DRIVER_KEY, tumbling("start_time", size), _tip_and_first_fare_measures()
    )
    return sums.select("driver_id", START, "tip_cents", *_first_fare_columns())


def window_carry_state(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour"
) -> DataFrame:
    """Return each driver's tips per window alongside those of their previous non-empty window, regardless of gaps."""
    fares = read_table(spark, data_dir, "taxi_fares")
    sums = aggregate_windows(
        fares, DRIVER_KEY, tumbling("start_time", size), tip_total_measures()
    ).drop(END)
    # Aggregation leaves one row per driver and window, so high-volume drivers don't cause skew here.
    window_spec = Window.partitionBy(*DRIVER_KEY).orderBy(START)
    return sums.withColumns(
        {
            "window_no": row_number().over(window_spec).cast("long"),
            "previous_start": lag(START).over(window_spec),
            "previous_cents": lag("tip_cents").over(window_spec),
        }
    )


def window_carry_state_live(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 hour",
    delay: str = "1 minute",
) -> DataFrame:
    """Emit each driver's tips alongside those of their previous window, as windows close on the fare stream."""
    job = StreamJob(spark, "window_carry_state_live", run)
    late_fares = job.append_table("late_fares")

    def aggregate_closed_windows(batch: MicroBatch) -> DataFrame:
        fares, watermark = assign_watermarks(batch, "start_time", delay)
        on_time_fares = route_late_rows(
            batch,
            assign_windows(fares, tumbling("start_time", size)),
            is_window_expired(),
            late_fares,
        )
        return close_windows(
            batch,
            aggregate(
                on_time_fares, [*DRIVER_KEY, *WINDOW_BOUNDS], tip_total_measures()
            ),
            DRIVER_KEY,
            tip_total_measures(),
            watermark,
        )

    def write_comparisons(batch: MicroBatch) -> None:
        lag_measures = {"previous": last_row(START, "tip_cents")}
        prior_state = aggregate(
            batch.state, DRIVER_KEY, {ROW_CNT: max_measure(ROW_CNT), **lag_measures}
        )
        comparison_columns = [
            coalesce(col(ROW_CNT) + 1, lit(1)).alias("window_no"),
            col("previous")[START].alias("previous_start"),
            col("previous.tip_cents").alias("previous_cents"),
        ]
        with_previous = running(
            batch.rows,
            DRIVER_KEY,
            [START],
            with_row_count_measure(lag_measures),
            start=prior_state,
            exclusive=True,
        )
        reports.write(
            with_previous.select("driver_id", START, "tip_cents", *comparison_columns),
            batch.id,
        )

    fare_stream = job.read(data_dir, "taxi_fares").select(
        "seq", "driver_id", "start_time", "tip"
    )
    sums = job.relay(fare_stream, aggregate_closed_windows, closes=True).drop(END)
    reports = job.append_table("reports")
    job.each_batch(
        sums,
        write_comparisons,
        state=track_previous_rows(sums, DRIVER_KEY, [unix_micros(START)]),
    )
    return reports.read()


def hourly_tip_leaderboard(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Rank the top drivers by hourly tips, including late fares and deduplicating to the first fare of each ride."""
    fares = read_table(spark, data_dir, "taxi_fares").select(
        "ride_id", "seq", "driver_id", "start_time", "tip"
    )
    deduplicated = first_per_key(fares, ["ride_id"], "seq")
    sums = aggregate_windows(
        deduplicated, DRIVER_KEY, tumbling("start_time", "1 hour"), tip_total_measures()
    )
    hourly_totals = aggregate(sums, [START], {"hour_cents": total("tip_cents")})
    top_drivers = top_k(sums, [START], descending_order("tip_cents", "driver_id"), top)
    return top_drivers.join(hourly_totals, START).select(
        START, RANK, "driver_id", "tip_cents", "hour_cents"
    )


def _tip_and_first_fare_measures() -> Measures:
    return {
        **tip_total_measures(),
        "first": first_row("seq", "ride_id", "payment_type"),
    }


def _first_fare_columns() -> list[Column]:
    return [
        col("first")[name].alias(f"first_{name}")
        for name in ("ride_id", "payment_type")
    ]
