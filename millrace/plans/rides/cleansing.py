"""Jobs that filter, deduplicate, route and sort the raw ride feed for downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, lit

from millrace.functions.geo import CITY_GRID, Grid, point_from_columns
from millrace.operators.unions import union_all
from millrace.session import resolve_output_dir
from millrace.sources.parquet_folders import write_sorted
from millrace.sources.tables import read_table
from millrace.streaming.job import RUN_ONCE, Output, Run, StreamJob
from millrace.streaming.rolling import deduplicate_keep_first


def filter_city_rides(events: DataFrame, grid: Grid) -> DataFrame:
    """Keep the events of rides that both start and end in the city, and add ``start_cell`` and ``end_cell``."""
    start = point_from_columns("start")
    end = point_from_columns("end")
    city_events = events.filter(grid.contains(start) & grid.contains(end))
    return city_events.withColumns(
        {"start_cell": grid.cell(start), "end_cell": grid.cell(end)}
    )


def ride_cleansing(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Write the ride events within the city bounds, with their pickup and drop-off grid cells."""
    job = StreamJob(spark, "ride_cleansing", run)
    return job.append(
        filter_city_rides(job.read(data_dir, "taxi_rides"), grid).drop("arrived_at"),
        "rides",
    )


def dedup_first(spark: SparkSession, data_dir: str, run: Run = RUN_ONCE) -> DataFrame:
    """Deduplicate ride events, writing only the first START and the first END to arrive for each ride.

    Deduplication state never expires, so a resent event is dropped regardless of its delay or payload.
    """
    job = StreamJob(spark, "dedup_first", run)
    keys = ["ride_id", "is_start"]
    events = job.read(data_dir, "taxi_rides").select(
        *keys, "seq", "arrived_at", "event_time", "taxi_id", "driver_id"
    )
    events_table = job.append_table("events")
    job.each_batch(
        deduplicate_keep_first(events, keys, "seq"),
        lambda batch: events_table.write(batch.rows, batch.id),
        mode="update",
    )
    return events_table.read()


def route_ride_outputs(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, seats: int = 4
) -> DataFrame:
    """Route each ride event to every matching output table: starts, ends, incomplete events and over-capacity taxis."""
    job = StreamJob(spark, "route_ride_outputs", run)
    common_cols = ["seq", "ride_id", "event_time"]
    has_event_time = col("event_time").isNotNull()
    has_missing_id = col("taxi_id").isNull() | col("driver_id").isNull()
    outputs = {
        "starts": Output(
            col("is_start") & has_event_time, [*common_cols, "start_lon", "start_lat"]
        ),
        "ends": Output(
            ~col("is_start") & has_event_time, [*common_cols, "end_lon", "end_lat"]
        ),
        "incomplete": Output(
            ~has_event_time | has_missing_id,
            [*common_cols, "is_start", "taxi_id", "driver_id"],
        ),
        "crowded": Output(
            col("passenger_cnt") > seats, [*common_cols, "taxi_id", "passenger_cnt"]
        ),
    }
    tables = job.route(job.read(data_dir, "taxi_rides"), outputs)
    return union_all(
        *(
            df.select(lit(name).alias("output_name"), *common_cols)
            for name, df in tables.items()
        )
    )


def order_ride_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all ride events sorted by event time, START before END on ties, with a ``sort_pos`` column."""
    sort_order = [asc_nulls_last("event_time"), desc("is_start"), asc("seq")]
    output_path = f"{resolve_output_dir(spark, 'order_ride_events', output)}/events"
    sorted_events = write_sorted(
        read_table(spark, data_dir, "taxi_rides"),
        sort_order,
        output_path,
        position="sort_pos",
    )
    return sorted_events.select("seq", "ride_id", "is_start", "event_time", "sort_pos")
