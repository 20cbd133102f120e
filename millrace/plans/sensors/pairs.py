"""Window and session joins between each sensor's temperature and smoke readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from millrace.functions.times import duration_to_micros, period_index
from millrace.operators.joins import join_connected_inputs, session_join, window_join
from millrace.operators.sessions import SESSION_BOUNDS
from millrace.operators.unions import connect
from millrace.operators.watermarks import (
    WATERMARK,
    is_behind_watermark,
    is_window_expired,
    with_watermark,
)
from millrace.operators.windows import (
    WINDOW_BOUNDS,
    END,
    START,
    assign_windows,
    result_time,
    sliding,
    tumbling,
)
from millrace.plans.sensors.temperatures import SENSOR_KEY
from millrace.session import materialize
from millrace.sources.tables import read_table
from millrace.streaming.arrival import route_late_rows, assign_watermarks
from millrace.streaming.firing import join_on_time_and_late
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.sessions import buffer_until_session_closed
from millrace.streaming.windows import buffer_until_window_closed

READING_KINDS = ("temperature", "smoke")


def join_tumbling(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "10 seconds",
    delay: str = "5 seconds",
) -> DataFrame:
    """Join each sensor's temperature and smoke streams by tumbling window, emitting pairs once when the window closes.

    The slower of the two streams determines the watermark. Readings that arrive after their window closes are dropped.
    """
    job = StreamJob(spark, "join_tumbling", run)
    pairs_table = job.append_table("pairs")
    windows = tumbling("event_time", size)

    def process_batch(batch: MicroBatch) -> None:
        readings, watermark = assign_watermarks(
            batch, "event_time", delay, _kind_predicates()
        )
        on_time_readings = batch.cache(
            assign_windows(readings, windows)
            .filter(~is_window_expired())
            .drop(WATERMARK)
        )
        pairs = window_join(
            *_split_by_kind(
                buffer_until_window_closed(batch, on_time_readings, watermark),
                "reading",
            ),
            SENSOR_KEY,
            windows,
        )
        value_cols = [
            col("left.reading").alias("temperature"),
            col("right.reading").alias("smoke"),
        ]
        pairs_table.write(
            pairs.select(*_pair_id_columns(), "sensor_id", "result_time", *value_cols),
            batch.id,
        )

    job.each_batch(
        _connect_reading_kinds(job.read(data_dir, "sensor_readings")).drop(
            "arrived_at"
        ),
        process_batch,
        closes=True,
    )
    return pairs_table.read()


def join_sliding(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "10 seconds",
    slide: str = "5 seconds",
) -> DataFrame:
    """Join each sensor's temperature and smoke readings, emitting a pair once per sliding window they share."""
    temperature, smoke = _split_by_kind(read_table(spark, data_dir, "sensor_readings"))
    pairs = window_join(
        temperature, smoke, SENSOR_KEY, sliding("event_time", size, slide)
    )
    return pairs.select(*_pair_id_columns(), START, "sensor_id", "result_time")


def join_session(
    spark: SparkSession, data_dir: str, *, gap: str = "5 seconds"
) -> DataFrame:
    """Join each sensor's temperature and smoke readings that fall in the same session window."""
    temperature, smoke = _split_by_kind(read_table(spark, data_dir, "sensor_readings"))
    pairs = session_join(temperature, smoke, SENSOR_KEY, "event_time", gap)
    return pairs.select(*_pair_id_columns(), "sensor_id", *SESSION_BOUNDS)


def join_session_live(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    gap: str = "5 seconds",
    delay: str = "5 seconds",
) -> DataFrame:
    """Join the on-time temperature and smoke readings of each session in the sensor stream when the session closes."""
    job = StreamJob(spark, "join_session_live", run)
    pairs_table = job.append_table("pairs")
    late_readings_table = job.append_table("late_readings")

    def process_batch(batch: MicroBatch) -> None:
        watermarked_readings, watermark = assign_watermarks(
            batch, "event_time", delay, _kind_predicates()
        )
        temperature, smoke = _split_by_kind(
            route_late_rows(
                batch,
                watermarked_readings,
                is_behind_watermark("event_time"),
                late_readings_table,
            )
        )
        connected_inputs = connect(
            [*SENSOR_KEY, "event_time"], left=temperature, right=smoke
        )
        closed_session_rows = buffer_until_session_closed(
            batch, connected_inputs, SENSOR_KEY, "event_time", gap, watermark
        )
        pairs = join_connected_inputs(
            closed_session_rows, [*SENSOR_KEY, *SESSION_BOUNDS]
        )
        pairs_table.write(
            pairs.select(*_pair_id_columns(), "sensor_id", *SESSION_BOUNDS), batch.id
        )

    job.each_batch(
        _connect_reading_kinds(job.read(data_dir, "sensor_readings")),
        process_batch,
        closes=True,
    )
    return pairs_table.read()


def join_with_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "10 seconds",
    delay: str = "5 seconds",
    lateness: str = "1 minute",
) -> DataFrame:
    """Join readings by tumbling window with allowed ``lateness``, and flag the pairs that include a late reading."""
    windows = tumbling("event_time", size)
    readings = _connect_reading_kinds(read_table(spark, data_dir, "sensor_readings"))
    windowed_readings = assign_windows(
        with_watermark(readings, "event_time", "seq", delay, inputs=_kind_predicates()),
        windows,
    )
    accepted_readings = windowed_readings.filter(
        ~is_window_expired(lateness)
    ).withColumn("is_late", is_window_expired())
    accepted_readings = materialize(
        accepted_readings.select("seq", "sensor_id", "kind", "event_time", "is_late")
    )
    pairs = window_join(
        *_split_by_kind(accepted_readings, "is_late"), SENSOR_KEY, windows
    )
    is_late = col("left.is_late") | col("right.is_late")
    return pairs.select(
        *_pair_id_columns(), "sensor_id", START, is_late.alias("is_late")
    )


def sensor_pair_log(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "10 seconds",
    slide: str = "5 seconds",
    delay: str = "5 seconds",
    lateness: str = "1 minute",
) -> DataFrame:
    """Write each sliding window's pairs when it closes, then any pairs formed by late readings within ``lateness``.

    Lateness is evaluated per window. A reading that is too late for all its windows is written to ``refused_readings``.
    """
    job = StreamJob(spark, "sensor_pair_log", run)
    pairs_table = job.append_table("pairs")
    rejected_table = job.append_table("refused_readings")
    last_window_end = timestamp_micros(
        period_index("event_time", slide) * duration_to_micros(slide)
        + duration_to_micros(size)
    )

    def process_batch(batch: MicroBatch) -> None:
        watermarked_readings, watermark = assign_watermarks(
            batch, "event_time", delay, _kind_predicates()
        )
        rejected_readings = (
            batch.cache(watermarked_readings)
            .withColumn(END, last_window_end)
            .filter(is_window_expired(lateness))
        )
        rejected_table.write(rejected_readings.select(batch.rows.columns), batch.id)

        accepted_readings = assign_windows(
            watermarked_readings, sliding("event_time", size, slide)
        ).filter(~is_window_expired(lateness))
        temperature, smoke = _split_by_kind(
            accepted_readings.withColumn("is_late", is_window_expired()),
            "is_late",
            *WINDOW_BOUNDS,
        )
        connected_inputs = connect(
            [*SENSOR_KEY, *WINDOW_BOUNDS], left=temperature, right=smoke
        )
        pairs = join_on_time_and_late(
            batch, connected_inputs, SENSOR_KEY, lateness, watermark
        )
        is_late = (col("left.is_late") | col("right.is_late")).alias("is_late")
        pairs_table.write(
            pairs.select(
                *_pair_id_columns(),
                START,
                "sensor_id",
                result_time().alias("result_time"),
                is_late,
            ),
            batch.id,
        )

    job.each_batch(
        _connect_reading_kinds(job.read(data_dir, "sensor_readings")),
        process_batch,
        closes=True,
    )
    return pairs_table.read()


def _connect_reading_kinds(readings: DataFrame) -> DataFrame:
    """Return the temperature and smoke inputs as one DataFrame, so their shared source files are scanned only once."""
    return readings.filter(col("kind").isin(*READING_KINDS))


def _kind_predicates() -> list[Column]:
    return [col("kind") == kind for kind in READING_KINDS]


def _split_by_kind(readings: DataFrame, *extra_cols: str) -> list[DataFrame]:
    """Split readings into temperature and smoke DataFrames, in that order."""
    return [
        readings.filter(predicate).select("seq", "sensor_id", "event_time", *extra_cols)
        for predicate in _kind_predicates()
    ]


def _pair_id_columns() -> list[Column]:
    return [
        col("left.seq").alias("temperature_seq"),
        col("right.seq").alias("smoke_seq"),
    ]
