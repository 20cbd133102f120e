"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups in output tables.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch can need more generated classes than the default cache holds, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression accounts for much of a small batch's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, or else a unique path for the job's tables under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. The always-false filter lets Catalyst optimise away downstream operations."""
    return spark.createDataFrame([], schema).filter("false")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so it can be reused without recomputation and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()
