"""Per-sensor temperature statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.numbers import is_finite
from millrace.operators.folds import rolling_fold
from millrace.operators.measures import (
    first_row,
    max_measure,
    min_measure,
    mean,
    min_by_row,
)
from millrace.operators.ranking import exact_median
from millrace.operators.skew import join_on_group
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import (
    END,
    START,
    accumulate_windows,
    aggregate_windows,
    assign_windows,
    process_windows,
    tumbling,
)
from millrace.sources.tables import read_table
from millrace.streaming.arrival import route_late_rows, assign_watermarks
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_rolling_fold, track_previous_folds
from millrace.streaming.windows import with_state_expiry, buffer_until_window_closed

SENSOR_KEY = ["sensor_id"]

# Each row halves the weight of earlier readings. After this many halvings, even the largest double underflows to zero.
_SMOOTHING_LOOKBACK_ROWS = 2200


def filter_temperatures(readings: DataFrame) -> DataFrame:
    """Return temperature readings with an event time and a finite value, including a faulty sensor's -999 sentinel."""
    is_valid = (
        (col("kind") == "temperature")
        & col("event_time").isNotNull()
        & is_finite("reading")
    )
    return readings.filter(is_valid).select("seq", "sensor_id", "event_time", "reading")


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each sensor's temperatures in arrival order, going halfway from the smoothed value to each reading."""
    readings = filter_temperatures(read_table(spark, data_dir, "sensor_readings")).drop(
        "event_time"
    )
    return rolling_fold(
        readings, SENSOR_KEY, ["seq"], "reading", _smooth_reading, result="smoothed"
    ).drop("reading")


def rolling_reduce_live(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Smooth each sensor's temperatures incrementally. This is the streaming version of ``rolling_reduce``."""
    job = StreamJob(spark, "rolling_reduce_live", run)
    table = job.append_table("smoothed")

    def process_batch(batch: MicroBatch) -> None:
        smoothed = update_rolling_fold(
            batch, SENSOR_KEY, "seq", "reading", _smooth_reading, result="smoothed"
        )
        table.write(smoothed.drop("reading"), batch.id)

    readings = filter_temperatures(job.read(data_dir, "sensor_readings")).drop(
        "event_time"
    )
    smoothing_state = track_previous_folds(
        readings,
        SENSOR_KEY,
        "seq",
        "reading",
        _smooth_reading,
        _SMOOTHING_LOOKBACK_ROWS,
    )
    job.each_batch(readings, process_batch, state=smoothing_state)
    return table.read()


def window_min_max(
    spark: SparkSession, data_dir: str, *, size: str = "5 minutes"
) -> DataFrame:
    """Return the minimum and maximum temperature per sensor and window, and identify the first reading to arrive."""
    readings = filter_temperatures(read_table(spark, data_dir, "sensor_readings"))
    min_max_measures = {
        "min_reading": min_measure("reading"),
        "max_reading": max_measure("reading"),
    }
    measures = {**min_max_measures, "first": first_row("seq", "event_time")}
    first_row_cols = [
        col("first.seq").alias("first_seq"),
        col("first.event_time").alias("first_event_time"),
    ]
    windows = aggregate_windows(
        readings, SENSOR_KEY, tumbling("event_time", size), measures
    )
    return windows.select("sensor_id", START, *min_max_measures, *first_row_cols)


def window_mean(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "5 minutes",
    max_delay: str | None = None,
) -> DataFrame:
    """Upsert the mean streamed temperature per sensor and window."""
    job = StreamJob(spark, "window_mean", run)
    readings = with_state_expiry(
        filter_temperatures(job.read(data_dir, "sensor_readings")),
        "event_time",
        max_delay,
    )
    accumulator = mean("reading", named="mean_reading", count_named="reading_cnt")
    means = accumulate_windows(
        readings, SENSOR_KEY, tumbling("event_time", size), accumulator
    )
    return job.upsert(means.drop(END), "means", [*SENSOR_KEY, START])


def window_smallest_reading(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "5 minutes",
    max_delay: str | None = None,
) -> DataFrame:
    """Upsert the lowest streamed reading per sensor and window, breaking ties by earliest arrival."""
    job = StreamJob(spark, "window_smallest_reading", run)
    readings = with_state_expiry(
        filter_temperatures(job.read(data_dir, "sensor_readings")),
        "event_time",
        max_delay,
    )
    measures = {"coldest": min_by_row("reading", "seq", "event_time")}
    windows = aggregate_windows(
        readings, SENSOR_KEY, tumbling("event_time", size), measures
    )
    min_readings = windows.select(
        "sensor_id", START, "coldest.seq", "coldest.event_time", "coldest.reading"
    )
    return job.upsert(min_readings, "coldest", [*SENSOR_KEY, START])


def window_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "5 minutes",
    max_deviation: float = 10.0,
) -> DataFrame:
    """Return the temperatures that differ by more than ``max_deviation`` from the median for their sensor and window."""
    return _find_outliers(
        filter_temperatures(read_table(spark, data_dir, "sensor_readings")),
        size,
        max_deviation,
    )


def window_outliers_live(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "5 minutes",
    max_deviation: float = 10.0,
    delay: str = "1 minute",
) -> DataFrame:
    """Emit the outliers of each window on the sensor stream when the window closes, excluding late readings."""
    job = StreamJob(spark, "window_outliers_live", run)
    outliers_table = job.append_table("outliers")
    late_table = job.append_table("late_readings")

    def process_batch(batch: MicroBatch) -> None:
        watermarked, watermark = assign_watermarks(batch, "event_time", delay)
        on_time_rows = route_late_rows(
            batch,
            assign_windows(watermarked, tumbling("event_time", size)),
            is_window_expired(),
            late_table,
        )
        outliers_table.write(
            _find_outliers(
                buffer_until_window_closed(batch, on_time_rows, watermark),
                size,
                max_deviation,
            ),
            batch.id,
        )

    job.each_batch(
        filter_temperatures(job.read(data_dir, "sensor_readings")),
        process_batch,
        closes=True,
    )
    return outliers_table.read()


def _smooth_reading(
    smoothed: Column | float, reading: Column | float
) -> Column | float:
    return (smoothed + reading) / 2


def _find_outliers(readings: DataFrame, size: str, max_deviation: float) -> DataFrame:
    def filter_by_deviation(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        with_median = join_on_group(
            df, exact_median(df, group_cols, "reading", "seq"), group_cols
        )
        return with_median.filter(F.abs(col("reading") - col("median")) > max_deviation)

    outliers = process_windows(
        readings, SENSOR_KEY, tumbling("event_time", size), filter_by_deviation
    )
    summary_cols = [
        col("median").alias("median_reading"),
        col("value_cnt").alias("window_cnt"),
    ]
    return outliers.select("seq", "sensor_id", "reading", START, *summary_cols)
