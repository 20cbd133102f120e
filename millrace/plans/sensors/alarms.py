"""Fire, sustained heat and inactivity alarms for the sensor stream."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, unix_micros, when

from millrace.functions.numbers import is_finite
from millrace.functions.times import duration_to_micros
from millrace.operators.episodes import EpisodeSpec
from millrace.operators.measures import max_measure, row_count
from millrace.operators.sessions import SESSION_END, SESSION_START
from millrace.operators.watermarks import is_behind_watermark
from millrace.operators.windows import END, START, aggregate_windows, tumbling
from millrace.plans.sensors.temperatures import SENSOR_KEY, filter_temperatures
from millrace.streaming.arrival import (
    WatermarkedRows,
    route_late_rows,
    assign_watermarks,
)
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.keyed_logic import KeyContext, KeyedLogic, run_keyed_logic
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.sessions import stream_session_changelog
from millrace.streaming.windows import with_state_expiry

_MICROS_PER_SECOND = duration_to_micros("1 second")


def fire_alarms(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "10 seconds",
    temperature_above: float = 60.0,
    smoke_above: float = 5.0,
    max_delay: str | None = None,
) -> DataFrame:
    """Raise an alarm as soon as a sensor exceeds both the temperature and smoke thresholds in the same window.

    Readings at or below the thresholds can't affect an alarm, so they are filtered at the scan and never enter state.
    """
    job = StreamJob(spark, "fire_alarms", run)
    kind, reading = col("kind"), col("reading")
    is_hot = (kind == "temperature") & (reading > temperature_above)
    is_smoky = (kind == "smoke") & (reading > smoke_above)
    readings = job.read(data_dir, "sensor_readings").filter(
        isnotnull("sensor_id") & is_finite(reading)
    )
    high_readings = with_state_expiry(
        readings.filter(is_hot | is_smoky), "event_time", max_delay
    )
    peak_measures = {
        "max_temperature": max_measure(when(is_hot, reading)),
        "max_smoke": max_measure(when(is_smoky, reading)),
    }
    window_peaks = aggregate_windows(
        high_readings, SENSOR_KEY, tumbling("event_time", size), peak_measures
    )
    return job.upsert(
        window_peaks.dropna(subset=list(peak_measures)).drop(END),
        "alarms",
        [*SENSOR_KEY, START],
    )


class SustainedHeatAlarm(KeyedLogic):
    """Sets a timer when a reading exceeds ``hot_above``, and cancels it if one drops below ``cool_below`` before it fires."""

    state_schema = "opening_seq BIGINT, reading_cnt BIGINT, peak DOUBLE"
    output_schema = (
        "opening_seq BIGINT, fired_at TIMESTAMP, reading_cnt BIGINT, peak DOUBLE"
    )

    def __init__(self, hot_above: float, cool_below: float, duration: str):
        self.hot_above = hot_above
        self.cool_below = cool_below
        self.duration = duration

    def episodes(self) -> EpisodeSpec:
        reading = col("reading")
        return EpisodeSpec(
            reading > self.hot_above,
            reading < self.cool_below,
            decided_after=self.duration,
        )

    def on_row(self, row: Row, context: KeyContext) -> None:
        state = context.state
        if row.reading < self.cool_below:
            state.clear()
            context.timers.clear()
        elif state:
            state.update(
                reading_cnt=state["reading_cnt"] + 1,
                peak=max(state["peak"], row.reading),
            )
        elif row.reading > self.hot_above:
            state.update(opening_seq=row.seq, reading_cnt=1, peak=row.reading)
            context.timers.set(
                (row.event_time + duration_to_micros(self.duration))
                // _MICROS_PER_SECOND
                * _MICROS_PER_SECOND
            )

    def on_timer(self, time: int, context: KeyContext) -> Iterator[tuple]:
        yield context.state["opening_seq"], time, context.state[
            "reading_cnt"
        ], context.state["peak"]


def overheat_timers(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    hot_above: float = 60.0,
    cool_below: float = 50.0,
    duration: str = "20 seconds",
    max_delay: str | None = None,
) -> DataFrame:
    """Raise one alarm per episode in which a sensor overheats and doesn't cool down within ``duration``.

    Readings are processed in event-time order, so without ``max_delay`` they are buffered until the input ends. An
    unbounded stream requires ``max_delay``; readings that arrive later than that are written to ``late_readings``.
    """
    if run.interval and max_delay is None:
        raise ValueError(
            "Without max_delay, a job that keeps running would never raise an alarm"
        )
    job = StreamJob(spark, "overheat_timers", run)
    late_readings_table = job.append_table("late_readings")

    def buffer_until_watermark(batch: MicroBatch) -> WatermarkedRows:
        readings, watermark = assign_watermarks(batch, "event_time", max_delay)
        readings = route_late_rows(
            batch, readings, is_behind_watermark("event_time"), late_readings_table
        )
        return WatermarkedRows(
            batch.wait_for(
                "not_yet_due", readings, unix_micros("event_time") + 1, watermark
            ),
            watermark,
        )

    stream = filter_temperatures(job.read(data_dir, "sensor_readings"))
    logic = SustainedHeatAlarm(hot_above, cool_below, duration)
    alarms = run_keyed_logic(
        job,
        stream,
        buffer_until_watermark,
        SENSOR_KEY,
        "event_time",
        ["event_time", "seq"],
        logic,
    )
    return job.append(
        alarms.select("opening_seq", "sensor_id", "fired_at", "reading_cnt", "peak"),
        "alarms",
    )


def count_on_inactivity(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    timeout: str = "1 minute",
) -> DataFrame:
    """Emit a sensor's cumulative reading count whenever it is inactive for longer than ``timeout``.

    A late reading that fills an inactivity gap retracts that gap's report and updates the counts in later reports.
    """
    job = StreamJob(spark, "count_on_inactivity", run)
    readings = job.read(data_dir, "sensor_readings").select("sensor_id", "event_time")
    measures = {"reading_cnt": row_count()}
    session_changes = stream_session_changelog(
        job,
        readings,
        SENSOR_KEY,
        "event_time",
        timeout,
        measures,
        once_ended=True,
        cumulative=True,
    )
    inactivity_reports = session_changes.drop(SESSION_START).withColumnRenamed(
        SESSION_END, "fired_at"
    )
    return job.apply(inactivity_reports, "silences", [*SENSOR_KEY, "fired_at"])
