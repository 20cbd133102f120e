"""Enrich fares with ride details from an external booking service."""

import asyncio
from collections.abc import AsyncIterator, Callable
from contextlib import asynccontextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.numbers import to_cents
from millrace.operators.lookups import LookupFn, Service, TimeoutHandler, async_lookup
from millrace.operators.measures import aggregate, row_count, total
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import WINDOW_BOUNDS, START, assign_windows, tumbling
from millrace.session import get_shuffle_partitions
from millrace.sources.tables import read_table
from millrace.streaming.arrival import route_late_rows, assign_watermarks
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.windows import close_windows


def _make_stub_service(
    response_fn: Callable[[int], object], response_type: str
) -> Service:
    async def lookup(ride_id: int) -> object:
        if ride_id % 500 == 0:
            await asyncio.Event().wait()
        await asyncio.sleep(0.001 * (1 + ride_id % 3))
        return response_fn(ride_id)

    @asynccontextmanager
    async def connect() -> AsyncIterator[LookupFn]:
        yield lookup

    return Service(connect, response_type, capacity=100, timeout="1000 milliseconds")


# In-process stubs for running without a network. They respond after a short, variable delay, and time out for every
# 500th ride. Pass your own ``Service`` to call a real service.
STUB_BOOKING_SERVICE = _make_stub_service(
    lambda ride_id: f"ref-{ride_id % 9973}", "string"
)
STUB_CHANNEL_SERVICE = _make_stub_service(lambda ride_id: ride_id % 7, "int")


def _null_fallback(ride_id: int) -> list[None]:
    return [None]


def lookup_unordered(
    spark: SparkSession, data_dir: str, *, service: Service = STUB_BOOKING_SERVICE
) -> DataFrame:
    """Look up each fare's booking code and emit results in completion order, with null on timeout."""
    enriched = async_lookup(
        _read_fare_slices(spark, data_dir),
        "ride_id",
        service,
        on_timeout=_null_fallback,
    )
    return enriched.select("seq", "ride_id", "answer", "timed_out")


def lookup_ordered(
    spark: SparkSession, data_dir: str, *, service: Service = STUB_BOOKING_SERVICE
) -> DataFrame:
    """Look up every fare's booking code, keeping each slice in arrival order and dropping fares that time out."""
    fares = _read_fare_slices(spark, data_dir).sortWithinPartitions("seq")
    return async_lookup(
        fares, "ride_id", service, ordered=True, on_timeout=lambda ride_id: []
    ).drop("timed_out")


def booking_channel_revenue(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    service: Service = STUB_CHANNEL_SERVICE,
    on_timeout: TimeoutHandler = _null_fallback,
    size: str = "1 minute",
    delay: str = "0 seconds",
) -> DataFrame:
    """Look up each streamed fare's booking channel, and emit revenue per window and channel when the window closes.

    The channel is null on timeout. Fares whose window has closed go to ``late_fares``. Lateness is checked before the
    lookup, so a slow response never makes a fare late. An interrupted micro-batch repeats its lookups on retry.
    """
    job = StreamJob(spark, "booking_channel_revenue", run)
    revenue = job.append_table("revenue")
    late_fares = job.append_table("late_fares")
    measures = {"fare_cnt": row_count(), "total_cents": total(to_cents("total_fare"))}

    def process_batch(batch: MicroBatch) -> None:
        fares, watermark = assign_watermarks(batch, "start_time", delay)
        on_time_fares = route_late_rows(
            batch,
            assign_windows(fares, tumbling("start_time", size)),
            is_window_expired(),
            late_fares,
        )
        requests = on_time_fares.repartition(
            get_shuffle_partitions(spark), "seq"
        ).select("ride_id", "total_fare", *WINDOW_BOUNDS)
        enriched = async_lookup(
            requests, "ride_id", service, on_timeout=on_timeout
        ).withColumnRenamed("answer", "channel")
        partials = aggregate(enriched, ["channel", *WINDOW_BOUNDS], measures)
        closed_windows = close_windows(
            batch, partials, ["channel"], measures, watermark
        )
        revenue.write(closed_windows.select(START, "channel", *measures), batch.id)

    job.each_batch(job.read(data_dir, "taxi_fares"), process_batch, closes=True)
    return revenue.read()


def _read_fare_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fares and repartition them evenly regardless of file size, because lookups are latency-bound."""
    fares = read_table(spark, data_dir, "taxi_fares").select("seq", "ride_id")
    return fares.repartition(get_shuffle_partitions(spark), "seq")
