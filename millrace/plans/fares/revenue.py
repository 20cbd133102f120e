"""Driver revenue, all-time and by calendar period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.functions.numbers import to_cents
from millrace.functions.times import plus
from millrace.operators.measures import aggregate, max_measure, row_count, total
from millrace.operators.windows import aggregate_windows, calendar_months, tumbling
from millrace.plans.fares.tips import DRIVER_KEY, tip_total_measures
from millrace.sources.tables import read_table
from millrace.streaming.job import RUN_ONCE, Run, StreamJob


def driver_totals_upsert(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Upsert each driver's fare count, tips and revenue from the fare stream.

    Updates contain full totals rather than increments, so they are idempotent if delivered twice.
    """
    job = StreamJob(spark, "driver_totals_upsert", run)
    measures = {
        "fare_cnt": row_count(),
        **tip_total_measures(),
        "total_cents": total(to_cents("total_fare")),
        "last_seq": max_measure("seq"),
    }
    return job.upsert(
        aggregate(job.read(data_dir, "taxi_fares"), DRIVER_KEY, measures),
        "totals",
        DRIVER_KEY,
    )


def window_tumbling_offset(
    spark: SparkSession, data_dir: str, *, size: str = "1 day", offset: str = "-8 hours"
) -> DataFrame:
    """Sum each driver's fares per local day. The default offset aligns windows to midnight in UTC+8."""
    return _aggregate_revenue(
        read_table(spark, data_dir, "taxi_fares"), tumbling("start_time", size, offset)
    )


def window_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's fares per UTC calendar month."""
    return _aggregate_revenue(
        read_table(spark, data_dir, "taxi_fares"), calendar_months("start_time")
    )


def fares_time_bounded(
    spark: SparkSession,
    data_dir: str,
    *,
    begin: str = "2024-02-28T00:00:00Z",
    duration: str = "36 hours"
) -> DataFrame:
    """Replay stored fares that start before ``begin`` plus ``duration``. The filter is pushed down to the scan."""
    cutoff = plus(lit(begin).cast("timestamp"), duration)
    return (
        read_table(spark, data_dir, "taxi_fares")
        .filter(col("start_time") < cutoff)
        .drop("arrived_at")
    )


def _aggregate_revenue(fares: DataFrame, windows: Column) -> DataFrame:
    measures = {"fare_cnt": row_count(), "total_cents": total(to_cents("total_fare"))}
    return aggregate_windows(fares, DRIVER_KEY, windows, measures)
