"""Measure the rows Spark reads, writes and shuffles for a workload, using a dedicated event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    rows_read: int
    rows_written: int
    rows_shuffled: int


def measure_task_metrics(
    spark: SparkSession, workload: Callable[[], object]
) -> TaskMetrics:
    """Sum the metrics of all tasks that run during ``workload``. No other Spark jobs may run concurrently."""
    with TemporaryDirectory() as log_dir:
        _record_event_log(spark, workload, Path(log_dir))
        events = [
            json.loads(line) for line in Path(log_dir, "work").read_text().splitlines()
        ]
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return TaskMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(task["Output Metrics"]["Records Written"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
    )


def _record_event_log(
    spark: SparkSession, workload: Callable[[], object], log_dir: Path
) -> None:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        workload()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
