"""Import and export text files to exchange records with other depots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.functions.geo import CITY_GRID, Grid
from millrace.operators.joins import pair_one_to_one
from millrace.operators.unions import connect, union_all
from millrace.plans.rides.cleansing import filter_city_rides
from millrace.session import materialize, resolve_output_dir
from millrace.sources.parquet_folders import write_table
from millrace.sources.record_lines import (
    FARE_LAYOUT,
    IS_VALID,
    RIDE_LAYOUT,
    RIDE_WITH_CELLS_LAYOUT,
    format_person,
    format_ride_and_fare,
)
from millrace.sources.tables import read_table
from millrace.sources.text_files import LINE, read_lines, watch_lines, write_lines
from millrace.streaming.job import RUN_ONCE, Output, Run, StreamJob


def read_text_folder(
    spark: SparkSession, data_dir: str, *, pattern: str = "*"
) -> DataFrame:
    """Read the text files in ``data_dir`` once, one row per line, without parsing or trimming."""
    return read_lines(spark, data_dir, pattern)


def ride_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "rides-*.csv",
    output: str | None = None,
) -> DataFrame:
    """Load the ride files in ``data_dir`` into a typed table, and write malformed lines to ``quarantine``.

    Rerunning overwrites both tables. The result contains every line with its validity flag.
    """
    parsed = RIDE_LAYOUT.parse(read_lines(spark, data_dir, pattern))
    output_dir = resolve_output_dir(spark, "ride_file_ingest", output)
    rides = write_table(parsed.filter(IS_VALID).drop(IS_VALID), f"{output_dir}/rides")
    quarantine = write_table(
        parsed.filter(~col(IS_VALID)).select(LINE), f"{output_dir}/quarantine"
    )
    return _union_with_valid_flag(rides, quarantine)


def fare_folder_watch(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    pattern: str = "fares-*.csv",
) -> DataFrame:
    """Watch ``data_dir`` and load each new fare file once, writing malformed lines to ``quarantine``.

    The pattern excludes other feeds and incomplete uploads. The result contains every line with its validity flag.
    """
    job = StreamJob(spark, "fare_folder_watch", run)
    outputs = {
        "fares": Output(col(IS_VALID), [LINE, *FARE_LAYOUT.fields]),
        "quarantine": Output(~col(IS_VALID), [LINE]),
    }
    tables = job.route(
        FARE_LAYOUT.parse(watch_lines(spark, data_dir, pattern, run.files_per_batch)),
        outputs,
    )
    return _union_with_valid_flag(tables["fares"], tables["quarantine"])


def export_record_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export all rides and fares as text files, one directory per feed. Rerunning overwrites the export."""
    return _export_feeds(
        resolve_output_dir(spark, "export_record_lines", output),
        ride=read_table(spark, data_dir, "taxi_rides").withColumn(
            LINE, RIDE_LAYOUT.print()
        ),
        fare=read_table(spark, data_dir, "taxi_fares").withColumn(
            LINE, FARE_LAYOUT.print()
        ),
    )


def export_trip_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = CITY_GRID,
    output: str | None = None,
) -> DataFrame:
    """Export in-city ride events with their grid cells, and ride starts joined to their fares, as text files.

    Each ride-fare pair takes the ``seq`` of whichever row arrived last.
    """
    events = read_table(spark, data_dir, "taxi_rides")
    fares = read_table(spark, data_dir, "taxi_fares")
    starts_and_fares = connect(
        ["ride_id", "seq"], ride=events.filter("is_start"), fare=fares
    )
    pairs = pair_one_to_one(
        starts_and_fares, ["ride_id"], "seq", "ride", "fare"
    ).filter("is_pair")
    return _export_feeds(
        resolve_output_dir(spark, "export_trip_lines", output),
        city_ride=filter_city_rides(events, grid).withColumn(
            LINE, RIDE_WITH_CELLS_LAYOUT.print()
        ),
        ride_and_fare=materialize(pairs).withColumn(
            LINE, format_ride_and_fare(col("ride"), col("fare"))
        ),
    )


def adult_filter(
    spark: SparkSession, data_dir: str, *, min_age: int = 18, output: str | None = None
) -> DataFrame:
    """Export people aged ``min_age`` or older as text files, one line per person."""
    adults = read_table(spark, data_dir, "persons").filter(col("age") >= min_age)
    lines = adults.withColumn(LINE, format_person("full_name", "age"))
    write_lines(lines, f"{resolve_output_dir(spark, 'adult_filter', output)}/adults")
    return lines


def _export_feeds(output_dir: str, **feeds: DataFrame) -> DataFrame:
    """Write each feed's lines to a subdirectory named after it, and return their union with ``feed`` and ``seq``."""
    for feed, df in feeds.items():
        write_lines(df, f"{output_dir}/{feed}")
    return union_all(
        *(df.select(lit(feed).alias("feed"), "seq", LINE) for feed, df in feeds.items())
    )


def _union_with_valid_flag(valid_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    return union_all(
        quarantine_df.withColumn(IS_VALID, lit(False)),
        valid_df.withColumn(IS_VALID, lit(True)),
    )
