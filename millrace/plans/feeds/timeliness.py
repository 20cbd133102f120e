"""Feed latency and lateness metrics, used to tune watermark delays and allowed lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
)

from millrace.functions.numbers import floor_div
from millrace.functions.times import duration_to_micros, subtract_duration, period_index
from millrace.operators.firing import fire_at_close
from millrace.operators.measures import row_count
from millrace.operators.sessions import aggregate_sessions
from millrace.operators.unions import union_all
from millrace.operators.watermarks import (
    WATERMARK,
    is_behind_watermark,
    is_window_expired,
    with_watermark,
)
from millrace.operators.windows import END, START, assign_windows, tumbling
from millrace.session import materialize
from millrace.sources.tables import EVENT_TIME_COLUMNS, number_range, read_table
from millrace.streaming.arrival import assign_watermarks
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch


def ride_watermarks(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    delay: str = "20 seconds",
) -> DataFrame:
    """Write each streamed ride event with the watermark at its arrival and a flag for whether it was late."""
    job = StreamJob(spark, "ride_watermarks", run)
    events_table = job.append_table("events")

    def process_batch(batch: MicroBatch) -> None:
        watermarked_events = assign_watermarks(batch, "event_time", delay).rows
        events_table.write(
            watermarked_events.withColumn("is_late", is_behind_watermark("event_time")),
            batch.id,
        )

    job.each_batch(
        job.read(data_dir, "taxi_rides").select("seq", "ride_id", "event_time"),
        process_batch,
    )
    return events_table.read()


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fares that arrived out of event-time order. The result is empty for an ordered feed."""
    fares = with_watermark(
        read_table(spark, data_dir, "taxi_fares"), "start_time", "seq"
    )
    return fares.filter(is_behind_watermark("start_time")).select(
        "seq", "driver_id", "start_time", WATERMARK
    )


def late_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "5 minutes",
    delay: str = "5 seconds",
    lateness: str = "1 minute",
) -> DataFrame:
    """Return the sensor readings that arrived after their window's allowed ``lateness`` had expired."""
    readings = with_watermark(
        read_table(spark, data_dir, "sensor_readings"), "event_time", "seq", delay
    )
    late_readings = assign_windows(readings, tumbling("event_time", size)).filter(
        is_window_expired(lateness)
    )
    return late_readings.select(
        "seq", "sensor_id", "event_time", "reading", END, WATERMARK
    )


def fire_on_watermark(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "1 minute",
    delay: str = "20 seconds",
) -> DataFrame:
    """Report which ride event closed each window, with the window's event count per driver at that point."""
    events = read_table(spark, data_dir, "taxi_rides")
    return fire_at_close(
        events,
        ["driver_id"],
        "event_time",
        "seq",
        size,
        delay,
        {"event_cnt": row_count()},
    ).drop(END)


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_s: Sequence[int] = (0, 5, 20, 60),
    size: str = "1 minute",
) -> DataFrame:
    """Count the rows that would be behind the watermark or miss their window, per feed and candidate delay."""
    watermarked_rows = with_watermark(
        _read_event_time_rows(spark, data_dir), "time", "seq", per=["feed"]
    )
    # Add a placeholder row per feed so empty feeds appear in the report. Its time is null, so it isn't counted.
    placeholder_rows = spark.range(1).select(
        explode(lit(list(EVENT_TIME_COLUMNS))).alias("feed")
    )
    rows = union_all(
        assign_windows(watermarked_rows, tumbling("time", size)), placeholder_rows
    )

    def build_late_counts(delay_s: int) -> Column:
        watermark = subtract_duration(WATERMARK, f"{delay_s} seconds")
        return struct(
            lit(delay_s).alias("delay_s"),
            count("time").alias("row_cnt"),
            count_if(is_behind_watermark("time", watermark)).alias("row_late_cnt"),
            count_if(is_window_expired(watermark=watermark)).alias("window_late_cnt"),
        )

    feed_counts = rows.groupBy("feed").agg(
        array(*map(build_late_counts, delays_s)).alias("counts")
    )
    return feed_counts.select("feed", inline("counts"))


def approx_lag_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    size: str = "1 hour",
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of arrival lag per feed and arrival-time window.

    Each estimate is an observed lag, with a relative rank error of at most ``1 / accuracy``.
    """
    lag_ms = floor_div(
        unix_micros("arrived_at") - unix_micros("time"),
        duration_to_micros("1 millisecond"),
    )
    lag_percentiles = percentile_approx(
        lag_ms, [percent / 100 for percent in percents], accuracy
    )
    rows = assign_windows(
        _read_event_time_rows(spark, data_dir), tumbling("arrived_at", size)
    )
    window_stats = rows.groupBy("feed", START).agg(
        count("*").alias("row_cnt"), lag_percentiles.alias("lags")
    )
    exploded_percentiles = explode(map_from_arrays(lit(list(percents)), "lags")).alias(
        "pct", "lag_ms"
    )
    return window_stats.select("*", exploded_percentiles).select(
        "feed", START, "pct", "row_cnt", "lag_ms"
    )


def sequence_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride events per arrival minute, zero-filling gaps between the first and last minute to expose outages."""
    minute_no = period_index("arrived_at", "1 minute").alias("minute_no")
    counts = materialize(
        read_table(spark, data_dir, "taxi_rides").groupBy(minute_no).count()
    )
    first_minute, last_minute = counts.agg(
        F.min("minute_no"), F.max("minute_no")
    ).first()
    minutes = (
        counts.select("minute_no")
        if first_minute is None
        else number_range(spark, first_minute, last_minute, "minute_no")
    )
    return minutes.join(counts, "minute_no", "left").select(
        "minute_no",
        timestamp_micros(col("minute_no") * duration_to_micros("1 minute")).alias(
            "minute_start"
        ),
        coalesce("count", lit(0)).alias("event_cnt"),
    )


def window_arrival_session(
    spark: SparkSession, data_dir: str, *, gap: str = "10 minutes"
) -> DataFrame:
    """Sessionize each sensor's readings by arrival time to find the periods when it was delivering data."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return aggregate_sessions(
        readings, ["sensor_id"], "arrived_at", gap, {"reading_cnt": row_count()}
    )


def _read_event_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all feeds that have a non-null event ``time``, tagged with their ``feed`` name."""
    feed_dfs = (
        read_table(spark, data_dir, feed).withColumns(
            {"feed": lit(feed), "time": col(time_col)}
        )
        for feed, time_col in EVENT_TIME_COLUMNS.items()
    )
    return union_all(
        *(df.select("feed", "seq", "arrived_at", "time") for df in feed_dfs)
    ).filter(isnotnull("time"))
