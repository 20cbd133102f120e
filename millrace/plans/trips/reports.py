"""Batch reports on rides and fares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by

from millrace.functions.geo import CITY_GRID, Grid, point_from_columns
from millrace.functions.numbers import to_cents
from millrace.operators.joins import cogroup_windows
from millrace.operators.measures import aggregate, row_count, total
from millrace.operators.rolling import first_per_key
from millrace.operators.unions import INPUT
from millrace.operators.windows import START, tumbling
from millrace.plans.rides.cleansing import filter_city_rides
from millrace.plans.rides.geography import with_zones
from millrace.sources.tables import read_table


def cogroup_rides_fares(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour"
) -> DataFrame:
    """Reconcile ride starts with fares per driver and window, counting unpaid rides and orphaned fares."""
    cogrouped = cogroup_windows(
        ["driver_id", "ride_id"],
        tumbling("event_time", size),
        start=read_table(spark, data_dir, "taxi_rides").filter("is_start"),
        fare=read_table(spark, data_dir, "taxi_fares").withColumnRenamed(
            "start_time", "event_time"
        ),
    )
    ride_measures = {
        f"{name}_cnt": row_count(col(INPUT) == name) for name in ("start", "fare")
    }
    counts_per_ride = aggregate(
        cogrouped, ["driver_id", START, "ride_id"], ride_measures
    )
    driver_measures = {
        "start_cnt": total("start_cnt"),
        "fare_cnt": total("fare_cnt"),
        "unpaid_cnt": row_count(col("fare_cnt") == 0),
        "orphan_cnt": row_count(col("start_cnt") == 0),
    }
    return aggregate(counts_per_ride, ["driver_id", START], driver_measures)


def district_flows(
    spark: SparkSession, data_dir: str, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Count city rides and sum fares per origin and destination district, using each ride's first START and fare."""
    starts = read_table(spark, data_dir, "taxi_rides").filter("is_start")
    starts = starts.select(
        "ride_id", "seq", "start_lon", "start_lat", "end_lon", "end_lat"
    )
    rides = filter_city_rides(first_per_key(starts, ["ride_id"], "seq"), grid)
    zones = read_table(spark, data_dir, "grid_zones")
    rides_with_zones = with_zones(
        rides,
        zones,
        grid,
        origin=point_from_columns("start"),
        target=point_from_columns("end"),
    )

    fares = read_table(spark, data_dir, "taxi_fares")
    first_fares = fares.groupBy("ride_id").agg(
        min_by(to_cents("total_fare"), "seq").alias("paid_cents")
    )
    district_cols = [
        col("origin.district").alias("from_district"),
        col("target.district").alias("to_district"),
    ]
    measures = {
        "ride_cnt": row_count(),
        "paid_cnt": row_count(col("paid_cents").isNotNull()),
        "total_cents": total(coalesce("paid_cents", lit(0))),
    }
    return aggregate(
        rides_with_zones.join(first_fares, "ride_id", "left"), district_cols, measures
    )
