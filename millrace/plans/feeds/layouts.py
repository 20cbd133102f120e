"""Read a feed in parallel slices, and write it to numbered partitions. Each job returns every row's assignment."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from millrace.operators import layout
from millrace.operators.layout import PARTITION_NO, SLICE_NO
from millrace.session import resolve_output_dir
from millrace.sources.parquet_folders import write_partitions
from millrace.sources.sliced import read_sliced
from millrace.sources.tables import read_table, table_path

_CHARGE_SCHEMA = "seq BIGINT, account_id BIGINT, event_time TIMESTAMP, amount DOUBLE"

# Greater than one, so that even a table that Spark reads as a single split has multiple slices.
_SLICES_PER_SPLIT = 2


def partitioned_source_scan(
    spark: SparkSession, data_dir: str, *, min_readers: int = 4
) -> DataFrame:
    """Read stored transactions in parallel, one slice per reader. Larger tables use more readers."""
    return read_sliced(
        spark, table_path(data_dir, "card_transactions"), _CHARGE_SCHEMA, min_readers
    )


def layout_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Write ride events partitioned by driver, so that all events for a driver are in the same partition."""
    partitioned = layout.partition_by_key(
        read_table(spark, data_dir, "taxi_rides"), ["driver_id"], partitions
    )
    stored = _store(partitioned, partitions, "layout_by_key", output)
    return stored.select(
        "seq", "driver_id", PARTITION_NO, lit(partitions).alias("partition_cnt")
    )


def layout_random(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 8,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write ride events to uniformly random partitions, which avoids skew from high-volume drivers."""
    partitioned = layout.partition_randomly(
        read_table(spark, data_dir, "taxi_rides"), "seq", partitions, seed
    )
    stored = _store(partitioned, partitions, "layout_random", output)
    return stored.select(
        "seq", "driver_id", PARTITION_NO, lit(partitions).alias("partition_cnt")
    )


def layout_balanced(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Write ride events, distributing each input slice round-robin across all partitions."""
    events = read_table(spark, data_dir, "taxi_rides")
    partitioned = layout.partition_round_robin(
        events, partitions, slices_per_split=_SLICES_PER_SPLIT
    )
    stored = _store(partitioned, partitions, "layout_balanced", output)
    return stored.select(
        "seq",
        "driver_id",
        SLICE_NO,
        PARTITION_NO,
        lit(partitions).alias("partition_cnt"),
    )


def layout_rescaled(
    spark: SparkSession, data_dir: str, *, fan_out: int = 2, output: str | None = None
) -> DataFrame:
    """Write fares, distributing each input slice evenly across its own ``fan_out`` partitions without a shuffle."""
    fares = read_table(spark, data_dir, "taxi_fares")
    partitioned = layout.rescale_partitions(
        fares, fan_out=fan_out, slices_per_split=_SLICES_PER_SPLIT
    )
    return _store(partitioned, fan_out, "layout_rescaled", output).select(
        "seq", "ride_id", SLICE_NO, PARTITION_NO
    )


def _partition_by_parity(ride_id: Column, partitions: int) -> Column:
    return pmod(ride_id, lit(2))


def layout_custom(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Callable[[Column, int], Column] = _partition_by_parity,
    partitions: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Write fares using ``rule`` as a custom partitioner on ride id. By default, even ids go to 0 and odd ids to 1."""
    partitioned = layout.partition_custom(
        read_table(spark, data_dir, "taxi_fares"), "ride_id", rule, partitions
    )
    return _store(partitioned, partitions, "layout_custom", output).select(
        "seq", "ride_id", PARTITION_NO
    )


def _store(
    df: DataFrame, partitions_per_task: int, job_name: str, output: str | None
) -> DataFrame:
    output_path = f"{resolve_output_dir(df.sparkSession, job_name, output)}/partitions"
    return write_partitions(df, output_path, partitions_per_task)
