"""Input tables and their schemas.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory that may keep receiving files.
Feeds start with two columns from the ingestion log: ``seq``, the global arrival order across all feeds, and
``arrived_at``, the ingestion timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.sources import folders

_LOG_COLUMNS_DDL = "seq BIGINT, arrived_at TIMESTAMP"

SCHEMAS = {
    "taxi_rides": f"""{_LOG_COLUMNS_DDL}, ride_id BIGINT, is_start BOOLEAN, event_time TIMESTAMP,
        start_lon FLOAT, start_lat FLOAT, end_lon FLOAT, end_lat FLOAT,
        passenger_cnt SMALLINT, taxi_id BIGINT, driver_id BIGINT""",
    "taxi_fares": f"""{_LOG_COLUMNS_DDL}, ride_id BIGINT, taxi_id BIGINT, driver_id BIGINT, start_time TIMESTAMP,
        payment_type STRING, tip FLOAT, tolls FLOAT, total_fare FLOAT""",
    "card_transactions": f"{_LOG_COLUMNS_DDL}, account_id BIGINT, event_time TIMESTAMP, amount DOUBLE",
    "account_profiles": f"""{_LOG_COLUMNS_DDL}, account_id BIGINT, event_time TIMESTAMP,
        full_name STRING, age INT, tier STRING""",
    "sensor_readings": f"{_LOG_COLUMNS_DDL}, sensor_id STRING, kind STRING, event_time TIMESTAMP, reading DOUBLE",
    "text_lines": f"{_LOG_COLUMNS_DDL}, line STRING",
    "control_words": f"{_LOG_COLUMNS_DDL}, word STRING",
    "feed_lines": "line_id BIGINT, file_name STRING, line STRING",
    "persons": "full_name STRING, age INT",
    "alert_rules": """revision_id BIGINT, rule_id BIGINT, valid_from TIMESTAMP,
        min_amount DOUBLE, max_amount DOUBLE, is_enabled BOOLEAN""",
    "grid_zones": "zone_id BIGINT, zone_x INT, zone_y INT, zone_name STRING, district STRING",
}

EVENT_TIME_COLUMNS = {
    "taxi_rides": "event_time",
    "taxi_fares": "start_time",
    "card_transactions": "event_time",
    "sensor_readings": "event_time",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's current contents as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that processes each file once, oldest first."""
    path = table_path(data_dir, table_name)
    if folders.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = table_path(data_dir, f"{{{table_name}}}")
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that picks up every new file. By default, Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def number_range(
    spark: SparkSession, first: int, last: int, col_name: str
) -> DataFrame:
    """Generate the integers from ``first`` to ``last``, inclusive, in parallel."""
    return spark.range(first, last + 1).toDF(col_name)
