"""Driver and taxi activity metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    when,
)

from millrace.functions.times import duration_to_micros
from millrace.operators.iteration import PASS_NO, iterate
from millrace.operators.joins import interval_join
from millrace.operators.measures import Measures, row_count
from millrace.operators.sessions import aggregate_sessions
from millrace.operators.watermarks import WATERMARK
from millrace.operators.windows import (
    END,
    START,
    aggregate_sliding_windows,
    aggregate_windows,
    reduce_windows,
    tumbling,
)
from millrace.session import resolve_output_dir
from millrace.sources.parquet_folders import write_table
from millrace.sources.tables import read_table
from millrace.streaming.arrival import assign_watermarks
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.sessions import close_sessions
from millrace.streaming.windows import with_state_expiry


def window_session_dynamic(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_after_start: str = "30 minutes",
    gap_after_end: str = "10 minutes",
) -> DataFrame:
    """Sessionize each driver's events, allowing a longer inactivity gap during a ride than between rides."""
    events = read_table(spark, data_dir, "taxi_rides")
    gap = _session_gap_by_event_type(gap_after_start, gap_after_end)
    return aggregate_sessions(
        events, ["driver_id"], "event_time", gap, _event_count_measures()
    )


def driver_shift_log(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    gap_after_start: str = "30 minutes",
    gap_after_end: str = "10 minutes",
    gap_rule: Column | None = None,
) -> DataFrame:
    """Sessionize the ride stream into driver shifts and write each shift once, when its session closes.

    Sessions use the running maximum arrival time across all drivers as a monotonic clock. If set, ``gap_rule``
    gives each event's session gap in microseconds and overrides the two gap durations.
    """
    job = StreamJob(spark, "driver_shift_log", run)
    shifts_table = job.append_table("shifts")
    gap = (
        _session_gap_by_event_type(gap_after_start, gap_after_end)
        if gap_rule is None
        else gap_rule
    )

    def process_batch(batch: MicroBatch) -> None:
        watermarked_events, watermark = assign_watermarks(
            batch, "arrived_at", "0 seconds"
        )
        events = watermarked_events.withColumn(
            "clock", greatest("arrived_at", WATERMARK)
        )
        closed_sessions = close_sessions(
            batch,
            events,
            ["driver_id"],
            "clock",
            col("gap"),
            _event_count_measures(),
            watermark,
        )
        shifts_table.write(closed_sessions, batch.id)

    rides = job.read(data_dir, "taxi_rides")
    job.each_batch(
        rides.select("seq", "arrived_at", "driver_id", "is_start", gap.alias("gap")),
        process_batch,
        closes=True,
    )
    return shifts_table.read()


def window_arrival_sliding(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "12 hours",
    slide: str = "1 hour",
    offset: str = "-8 hours",
) -> DataFrame:
    """Count each driver's events in sliding arrival-time windows, where events can never be late."""
    events = read_table(spark, data_dir, "taxi_rides")
    return aggregate_sliding_windows(
        events,
        ["driver_id"],
        "arrived_at",
        _event_count_measures(),
        size,
        slide,
        offset,
    ).drop(END)


def window_wall_clock(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, size: str = "1 minute"
) -> DataFrame:
    """Count each driver's streamed events in tumbling processing-time windows.

    Use this for feeds without a usable timestamp. Each micro-batch reads the wall clock once and reuses that
    timestamp if it is replayed after a failure.
    """
    job = StreamJob(spark, "window_wall_clock", run)
    events = job.read(data_dir, "taxi_rides").withColumn(
        "processed_at", current_timestamp()
    )
    # Delay the watermark by one window so that a small backward clock adjustment doesn't drop events.
    watermarked_events = with_state_expiry(events, "processed_at", size)
    counts = aggregate_windows(
        watermarked_events,
        ["driver_id"],
        tumbling("processed_at", size),
        _event_count_measures(),
    )
    return job.upsert(counts, "counts", ["driver_id", START])


def window_reduce(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour"
) -> DataFrame:
    """Reduce each driver's ride starts to one row per window: first pickup, last drop-off and total passengers."""
    starts = read_table(spark, data_dir, "taxi_rides").filter("is_start")
    passengers = coalesce("passenger_cnt", lit(0)).cast("long").alias("passenger_sum")
    ride = struct("start_lon", "start_lat", "end_lon", "end_lat", passengers)
    merged_rides = reduce_windows(
        starts, ["driver_id"], tumbling("event_time", size), "seq", ride, _merge_rides
    )
    return merged_rides.select("driver_id", START, "record.*")


def taxi_turnarounds(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    within: str = "10 minutes",
    max_delay: str | None = None,
) -> DataFrame:
    """Interval-join each streamed drop-off to every other ride that the same taxi starts shortly afterwards."""
    job = StreamJob(spark, "taxi_turnarounds", run)
    events = with_state_expiry(
        job.read(data_dir, "taxi_rides"), "event_time", max_delay
    )
    ends, starts = (
        events.filter(col("is_start") == is_start).select(
            "seq", "ride_id", "taxi_id", "event_time"
        )
        for is_start in (False, True)
    )
    pairs = interval_join(
        ends,
        starts,
        ["taxi_id"],
        "event_time",
        "0 seconds",
        within,
        include_lower=False,
    )
    turnarounds = pairs.filter(col("left.ride_id") != col("right.ride_id")).select(
        col("left.seq").alias("end_seq"),
        col("right.seq").alias("start_seq"),
        "taxi_id",
        col("left.event_time").alias("idle_from"),
        "result_time",
    )
    return job.append(turnarounds, "turnarounds")


def countdown_iteration(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decrement each ride start's passenger count in a feedback loop and write every iteration.

    The first iteration always runs, so a ride with no passengers yields a single row with ``remaining`` set to -1.
    """
    starts = read_table(spark, data_dir, "taxi_rides").filter(
        col("is_start") & col("passenger_cnt").isNotNull()
    )
    iterations = iterate(
        starts.select("seq", col("passenger_cnt").cast("long").alias("remaining")),
        ["remaining"],
        body=lambda remaining: {"remaining": remaining - 1},
        feed_back=lambda remaining: remaining > 0,
        every_pass=True,
    )
    output_path = f"{resolve_output_dir(spark, 'countdown_iteration', output)}/passes"
    return write_table(iterations.select("seq", PASS_NO, "remaining"), output_path)


def _session_gap_by_event_type(gap_after_start: str, gap_after_end: str) -> Column:
    return when(col("is_start"), duration_to_micros(gap_after_start)).otherwise(
        duration_to_micros(gap_after_end)
    )


def _event_count_measures() -> Measures:
    return {"event_cnt": row_count(), "start_cnt": row_count("is_start")}


def _merge_rides(earlier: Column, later: Column) -> Column:
    return (
        earlier.withField("end_lon", later["end_lon"])
        .withField("end_lat", later["end_lat"])
        .withField("passenger_sum", earlier["passenger_sum"] + later["passenger_sum"])
    )
