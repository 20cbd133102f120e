"""Sensor online/offline status based on processing time."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.times import duration_to_micros
from millrace.plans.sensors.temperatures import SENSOR_KEY
from millrace.streaming.job import RUN_ONCE, Run, StreamJob

_PARTIAL_COUNT_SCHEMA = "reading_cnt BIGINT, last_seq BIGINT"


def sensor_presence(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, timeout: str = "1 hour"
) -> DataFrame:
    """Upsert each sensor's running reading count, and mark the sensor offline after ``timeout`` without readings.

    Event time stops advancing when the whole feed goes down, so this uses Spark's processing-time timeouts, which fire
    without input as long as the job runs with a trigger interval.
    """
    job = StreamJob(spark, "sensor_presence", run, has_clock_timeouts=True)
    timeout_ms = duration_to_micros(timeout) // 1000

    def update_presence(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if not state.hasTimedOut:
            partials = [
                (int(pdf["reading_cnt"].sum()), int(pdf["last_seq"].max()))
                for pdf in pdfs
            ]
            if state.exists:
                partials.append(state.get)
            state.update(
                (sum(count for count, _ in partials), max(seq for _, seq in partials))
            )
            state.setTimeoutDuration(timeout_ms)
        status = (*key, not state.hasTimedOut, *state.get)
        yield pd.DataFrame(
            [status], columns=["sensor_id", "is_online", "reading_cnt", "last_seq"]
        )

    readings = job.read(data_dir, "sensor_readings").select("sensor_id", "seq")
    by_sensor = readings.mapInArrow(
        _pre_aggregate_counts, f"sensor_id STRING, {_PARTIAL_COUNT_SCHEMA}"
    ).groupBy(*SENSOR_KEY)
    statuses = by_sensor.applyInPandasWithState(
        update_presence,
        outputStructType=f"sensor_id STRING, is_online BOOLEAN, {_PARTIAL_COUNT_SCHEMA}",
        stateStructType=_PARTIAL_COUNT_SCHEMA,
        outputMode="update",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )
    return job.upsert(statuses, "presence", SENSOR_KEY)


def _pre_aggregate_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate per sensor. Stateful functions have no map-side combine and would receive every row of a hot key."""
    for batch in batches:
        partials = (
            pa.table(batch)
            .group_by("sensor_id", use_threads=False)
            .aggregate([("seq", "count"), ("seq", "max")])
        )
        yield from partials.rename_columns(
            {"seq_count": "reading_cnt", "seq_max": "last_seq"}
        ).to_batches()
