"""Alerts for long-running rides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions.times import instant, plus
from millrace.operators.measures import (
    aggregate,
    to_partial_columns,
    first_row,
    min_measure,
    merge_partials,
)
from millrace.operators.unions import union_all
from millrace.operators.watermarks import WATERMARK
from millrace.streaming.arrival import repartition_for_reuse, assign_watermarks
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch

_RIDE_KEY = ["ride_id"]


def long_ride_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    max_duration: str = "30 minutes",
    timeout: str = "2 hours",
    delay: str = "1 minute",
) -> DataFrame:
    """Emit one alert for each ride that exceeds ``max_duration`` or times out waiting for its END event.

    Each ride is evaluated using the first START and the first END to arrive. The reason is ``timeout`` if no END has
    arrived when the watermark advances more than ``timeout`` past the start time, or when the input ends. It is
    ``too_long`` if the END's event time is more than ``max_duration`` after the START's.
    """
    job = StreamJob(spark, "long_ride_alerts", run)
    alerts_table = job.append_table("alerts")
    is_start = col("is_start")
    first_event_measures = {
        "start": first_row("seq", "event_time", where=is_start),
        "end": first_row("seq", "event_time", where=~is_start),
    }
    batch_measures = {
        "awaited_seq": min_measure(when(is_start, col("seq"))),
        "new_end": first_row("seq", WATERMARK, where=~is_start),
    }

    def process_batch(batch: MicroBatch) -> None:
        events, watermark = assign_watermarks(batch, "event_time", delay)
        partials = union_all(
            batch.state,
            events.withColumns(to_partial_columns(batch_measures)).select(
                *_RIDE_KEY, *batch_measures
            ),
        )
        rides = merge_partials(
            batch.with_held("under_way", partials),
            _RIDE_KEY,
            first_event_measures | batch_measures,
        )
        # Keep rides whose first START is in this batch or carried over from the last. The rest are already classified.
        rides = rides.filter(col("awaited_seq") == col("start.seq"))
        rides = batch.cache(
            rides.withColumn(
                "reason",
                _classify_ride_duration(
                    max_duration, timeout, watermark, batch.is_last
                ),
            )
        )

        alerts = rides.filter(col("reason") != "in_time")
        alerts_table.write(
            alerts.select(
                "ride_id", col("start.event_time").alias("start_time"), "reason"
            ),
            batch.id,
        )
        batch.hold("under_way", rides.filter(col("reason").isNull()))

    timestamped_events = job.read(data_dir, "taxi_rides").filter(
        col("event_time").isNotNull()
    )
    events = repartition_for_reuse(
        timestamped_events.select("seq", "ride_id", "is_start", "event_time")
    )
    job.each_batch(
        events,
        process_batch,
        closes=True,
        state=aggregate(events, _RIDE_KEY, first_event_measures),
    )
    return alerts_table.read()


def _classify_ride_duration(
    max_duration: str, timeout: str, watermark: int | None, is_last_batch: bool
) -> Column:
    """Classify a ride as ``timeout``, ``too_long`` or ``in_time``, or null if it is still pending."""
    start, end = col("start"), col("end")
    deadline = plus(start["event_time"], timeout)
    return (
        when(start.isNull(), None)
        .when(
            end.isNull(),
            when((deadline < instant(watermark)) | is_last_batch, "timeout"),
        )
        .when(
            (end["seq"] > start["seq"]) & (deadline < col("new_end")[WATERMARK]),
            "timeout",
        )
        .when(end["event_time"] > plus(start["event_time"], max_duration), "too_long")
        .otherwise("in_time")
    )
