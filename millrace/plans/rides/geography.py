"""Geospatial analysis of ride pickups, headings and routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count_distinct, lit, struct, when

from millrace.functions.geo import (
    CITY_GRID,
    Grid,
    Point,
    distance_km,
    heading_degrees,
    is_valid_coordinate,
    point_from_columns,
)
from millrace.functions.numbers import floor_div
from millrace.operators.clustering import find_clusters
from millrace.operators.measures import aggregate, max_by_row, row_count
from millrace.operators.ranking import RANK
from millrace.operators.rolling import first_per_key
from millrace.operators.routes import count_cell_crossings
from millrace.operators.skew import broadcast_if_small
from millrace.operators.windows import START, assign_windows, sliding
from millrace.plans.rides.cleansing import filter_city_rides
from millrace.sources.tables import read_table
from millrace.streaming.arrival import repartition_for_reuse
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_running_measures, track_previous_rows
from millrace.streaming.windows import stream_top_counts

CELLS_PER_ZONE_SIDE = 10


def with_zones(
    events: DataFrame, zones: DataFrame, grid: Grid, **points: Point
) -> DataFrame:
    """Add a zone struct column for each named point; null if the point is outside the city or has no matching zone."""
    deduplicated_zones = first_per_key(zones, ["zone_x", "zone_y"], "zone_id")
    lookup = broadcast_if_small(
        deduplicated_zones.select("zone_x", "zone_y", struct("*").alias("_zone"))
    )
    for name, point in points.items():
        x, y = (
            when(grid.contains(point), floor_div(index, CELLS_PER_ZONE_SIDE))
            for index in (grid.x(point), grid.y(point))
        )
        enriched_events = events.withColumns({"zone_x": x, "zone_y": y}).join(
            lookup, ["zone_x", "zone_y"], "left"
        )
        events = enriched_events.drop("zone_x", "zone_y").withColumnRenamed(
            "_zone", name
        )
    return events


def zone_lookup(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Enrich each streamed ride start with the zone and district of its pickup point."""
    job = StreamJob(spark, "zone_lookup", run)
    starts = job.read(data_dir, "taxi_rides").filter("is_start")
    enriched_starts = with_zones(
        starts,
        read_table(spark, data_dir, "grid_zones"),
        grid,
        zone=point_from_columns("start"),
    )
    return job.append(
        enriched_starts.select(
            "seq", "ride_id", "zone.zone_id", "zone.zone_name", "zone.district"
        ),
        "starts",
    )


def cell_heatmap(
    spark: SparkSession, data_dir: str, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Count the distinct rides picked up in each grid cell, with the cell's center for plotting."""
    pickups = _read_ride_starts(spark, data_dir).filter(
        grid.contains(point_from_columns("start"))
    )
    counts = pickups.groupBy(grid.cell(point_from_columns("start")).alias("cell")).agg(
        count_distinct("ride_id").alias("ride_cnt")
    )
    center = grid.center(col("cell"))
    return counts.withColumns({"center_lon": center.lon, "center_lat": center.lat})


def route_cell_traffic(
    spark: SparkSession, data_dir: str, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Count the ride starts whose straight line from pickup to drop-off crosses each grid cell."""
    crossings = count_cell_crossings(
        filter_city_rides(_read_ride_starts(spark, data_dir), grid),
        point_from_columns("start"),
        point_from_columns("end"),
        grid,
    )
    return crossings.withColumnRenamed("trip_cnt", "ride_cnt")


def rides_near_point(
    spark: SparkSession,
    data_dir: str,
    *,
    lon: float = -73.875,
    lat: float = 40.75,
    radius_km: float = 8.0,
) -> DataFrame:
    """Return the pickups and drop-offs within ``radius_km`` of a point.

    The filter uses the conventional, uncorrected ``distance_km``; ``corrected_km`` is the true distance.
    """
    is_start = col("is_start")
    center = Point(lit(lon), lit(lat))
    event_point = Point(
        *(
            when(is_start, start).otherwise(end)
            for start, end in zip(
                point_from_columns("start"), point_from_columns("end")
            )
        )
    )
    distances = read_table(spark, data_dir, "taxi_rides").select(
        "seq",
        "ride_id",
        "is_start",
        distance_km(event_point, center).alias("distance_km"),
        distance_km(event_point, center, corrected=True).alias("corrected_km"),
    )
    return distances.filter(col("distance_km") <= radius_km)


def ride_headings(
    spark: SparkSession,
    data_dir: str,
    *,
    sector_degrees: int = 45,
    corrected: bool = False,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Count distinct city rides by the compass sector of their heading, numbered clockwise from east."""
    start = point_from_columns("start")
    end = point_from_columns("end")
    moving_rides = filter_city_rides(_read_ride_starts(spark, data_dir), grid).filter(
        (start.lon != end.lon) | (start.lat != end.lat)
    )
    sector = floor_div(
        heading_degrees(start, end, corrected=corrected), sector_degrees
    ).cast("int")
    return moving_rides.groupBy(sector.alias("sector")).agg(
        count_distinct("ride_id").alias("ride_cnt")
    )


def pickup_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 8,
    tolerance: float = 0.0002,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Find the city's pickup hotspots with k-means clustering, to within ``tolerance`` degrees."""
    return find_clusters(
        _read_ride_starts(spark, data_dir),
        point_from_columns("start"),
        grid,
        clusters,
        tolerance,
    )


def popular_cells_sliding(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 hour",
    slide: str = "15 minutes",
    top: int = 5,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Maintain a top-N ranking of grid cells by distinct pickups in each sliding window."""
    job = StreamJob(spark, "popular_cells_sliding", run)
    starts = job.read(data_dir, "taxi_rides").filter(
        col("is_start") & grid.contains(point_from_columns("start"))
    )
    pickups = assign_windows(
        starts.withColumn("cell", grid.cell(point_from_columns("start"))),
        sliding("event_time", size, slide),
    )
    counts = aggregate(
        pickups.select(START, "cell", "ride_id").distinct(),
        [START, "cell"],
        {"ride_cnt": row_count()},
    )
    return job.upsert(
        stream_top_counts(job, counts, "cell", "ride_cnt", top),
        "ranking",
        [START, RANK],
    )


def rolling_max_start_cell(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Write each streamed ride event with the running max start cell for its passenger count and that cell's first ``seq``.

    Events outside the city are included, so a cell ID may be negative or beyond the grid's range.
    """
    job = StreamJob(spark, "rolling_max_start_cell", run)
    maxima_table = job.append_table("maxima")

    def process_batch(batch: MicroBatch) -> None:
        events = update_running_measures(
            batch, ["passenger_cnt"], ["seq"], {"max": max_by_row("cell", "seq")}
        )
        max_cols = [
            col("max.cell").alias("max_start_cell"),
            col("max.seq").alias("max_seq"),
        ]
        maxima_table.write(events.select("seq", "passenger_cnt", *max_cols), batch.id)

    valid_events = job.read(data_dir, "taxi_rides").filter(
        is_valid_coordinate(point_from_columns("start"))
    )
    cells = repartition_for_reuse(
        valid_events.select(
            "seq", "passenger_cnt", grid.cell(point_from_columns("start")).alias("cell")
        )
    )
    job.each_batch(
        cells,
        process_batch,
        state=track_previous_rows(
            cells, ["passenger_cnt"], ["cell", bitwise_not("seq")]
        ),
    )
    return maxima_table.read()


def _read_ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_rides").filter("is_start")
