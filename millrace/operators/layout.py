"""Partitioning strategies that assign each row to a numbered output partition.

Each strategy adds ``partition_no`` and leaves the rows otherwise unchanged. The assignment is deterministic, based only
on a row's content or its position in the stored input, so task retries can't drop or duplicate rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from millrace.functions.numbers import floor_div

PARTITION_NO = "partition_no"
SLICE_NO = "slice_no"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def partition_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition rows so that equal keys share a partition."""
    return _with_partition_no(df, pmod(xxhash64(*keys), lit(num_partitions)))


def partition_randomly(
    df: DataFrame, row_id: str, num_partitions: int, seed: int = 0
) -> DataFrame:
    """Distribute rows uniformly, regardless of key, using a seeded hash of the row ID."""
    return _with_partition_no(
        df, pmod(xxhash64(lit(seed), row_id), lit(num_partitions))
    )


def partition_custom(
    df: DataFrame,
    key: str,
    partitioner: Callable[[Column, int], Column],
    num_partitions: int,
) -> DataFrame:
    """Assign partitions with ``partitioner(key, num_partitions)``. A null or out-of-range result fails the job."""
    partition_no = partitioner(col(key), num_partitions)
    error_message = format_string(
        f"The rule chose partition %s, but there are only {num_partitions}",
        partition_no,
    )
    return _with_partition_no(
        df,
        when(partition_no.between(0, num_partitions - 1), partition_no).otherwise(
            raise_error(error_message)
        ),
    )


def partition_round_robin(
    df: DataFrame, num_partitions: int, *, slices_per_split: int = 1
) -> DataFrame:
    """Distribute the rows of each input slice, identified by ``slice_no``, round-robin across all partitions.

    A slice is an input split of the scan, or every ``slices_per_split``-th row of a split.
    """
    partition_no = pmod(col("_position") + col(SLICE_NO), lit(num_partitions))
    return _with_partition_no(_assign_slices(df, slices_per_split), partition_no).drop(
        "_position"
    )


def rescale_partitions(
    df: DataFrame, *, fan_out: int = 1, fan_in: int = 1, slices_per_split: int = 1
) -> DataFrame:
    """Distribute the rows of each group of ``fan_in`` slices round-robin across its own ``fan_out`` partitions."""
    partition_no = floor_div(col(SLICE_NO), fan_in) * fan_out + pmod(
        "_position", lit(fan_out)
    )
    return _with_partition_no(_assign_slices(df, slices_per_split), partition_no).drop(
        "_position"
    )


def position_in_partition() -> Column:
    """Return the zero-based position of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def _assign_slices(df: DataFrame, slices_per_split: int) -> DataFrame:
    """Add each row's slice number and its position within that slice."""
    position = col("_position")
    slice_no = (
        spark_partition_id() * slices_per_split + position % slices_per_split
    ).cast("int")
    numbered_df = df.withColumn("_position", position_in_partition())
    return numbered_df.withColumns(
        {SLICE_NO: slice_no, "_position": floor_div(position, slices_per_split)}
    )


def _with_partition_no(df: DataFrame, partition_no: Column) -> DataFrame:
    return df.withColumn(PARTITION_NO, partition_no.cast("int"))
