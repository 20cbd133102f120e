"""Windowed mean temperatures with count-, delta- and time-based eviction to reflect each sensor's current state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from millrace.operators.eviction import IS_KEPT, keep_last_n, flag_within_delta
from millrace.operators.windows import START, assign_windows, tumbling
from millrace.plans.sensors.temperatures import SENSOR_KEY, filter_temperatures
from millrace.sources.tables import read_table
from millrace.streaming.eviction import sum_recent_values
from millrace.streaming.job import RUN_ONCE, Run, StreamJob

_WINDOW_KEY = [*SENSOR_KEY, START]


def evict_by_count(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour", keep: int = 5
) -> DataFrame:
    """Average the last ``keep`` temperatures, in arrival order, per sensor and window."""
    readings = _assign_temperature_windows(
        read_table(spark, data_dir, "sensor_readings"), size
    )
    retained_by_window = keep_last_n(readings, _WINDOW_KEY, "seq", keep).groupBy(
        *_WINDOW_KEY
    )
    return retained_by_window.agg(
        count("*").alias("kept_cnt"),
        F.max("evicted_cnt").alias("evicted_cnt"),
        avg("reading").alias("mean_reading"),
    )


def evict_by_delta(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour", threshold: float = 5.0
) -> DataFrame:
    """Average the temperatures within ``threshold`` of the last one to arrive, per sensor and window."""
    readings = _assign_temperature_windows(
        read_table(spark, data_dir, "sensor_readings"), size
    )
    flagged = flag_within_delta(readings, _WINDOW_KEY, "seq", "reading", threshold)
    is_kept = col(IS_KEPT)
    return flagged.groupBy(*_WINDOW_KEY, col("last_value").alias("last_reading")).agg(
        count_if(is_kept).alias("kept_cnt"),
        count_if(~is_kept).alias("evicted_cnt"),
        avg(when(is_kept, col("reading"))).alias("mean_reading"),
    )


def evict_by_time(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 hour",
    keep: str = "30 seconds"
) -> DataFrame:
    """Upsert the mean of the streamed temperatures within ``keep`` of the latest event time, per sensor and window."""
    job = StreamJob(spark, "evict_by_time", run)
    sums = sum_recent_values(
        _assign_temperature_windows(job.read(data_dir, "sensor_readings"), size),
        _WINDOW_KEY,
        "event_time",
        "reading",
        keep,
    )
    means = sums.withColumn("mean_reading", col("kept_sum") / col("kept_cnt")).drop(
        "kept_sum"
    )
    return job.upsert(means, "means", _WINDOW_KEY)


def _assign_temperature_windows(readings: DataFrame, size: str) -> DataFrame:
    return assign_windows(filter_temperatures(readings), tumbling("event_time", size))
