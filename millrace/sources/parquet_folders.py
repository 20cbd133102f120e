"""Parquet writers for batch jobs. Each overwrites any existing table and returns a DataFrame of the written data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from millrace.operators.layout import PARTITION_NO
from millrace.operators.measures import total
from millrace.operators.rolling import running
from millrace.operators.skew import broadcast_if_small
from millrace.session import materialize

_MAX_FILES_PER_TASK = 16
# Spark's part file names contain the task number, followed by a zero-based file counter within that task.
_PART_FILE_PATTERN = r"part-(\d+)-.*-c(\d+)\."


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` without repartitioning or sorting."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partitions_per_task: int) -> DataFrame:
    """Write ``df`` partitioned by ``partition_no``.

    If each task has rows for only a few output partitions, it writes them directly. This avoids a shuffle and gives a
    partition with a hot key as many writers as any other. Otherwise, rows are rebalanced first to avoid small files.
    """
    output_df = (
        df
        if partitions_per_task <= _MAX_FILES_PER_TASK
        else df.hint("rebalance", PARTITION_NO)
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(PARTITION_NO).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(
    df: DataFrame, order_by: Sequence[Column], path: str, position: str
) -> DataFrame:
    """Write ``df`` globally sorted by ``order_by``, and return it with a 1-based row number in the ``position`` column.

    The row number is the row's index in its file plus the row counts of the preceding files, which avoids moving all
    rows to a single partition.
    """
    file_order_cols = {
        name: regexp_extract(
            "_metadata.file_name", _PART_FILE_PATTERN, group_index
        ).cast("int")
        for group_index, name in enumerate(["_task_no", "_file_no"], start=1)
    }
    written_df = write_table(df.orderBy(*order_by), path)
    indexed_df = written_df.withColumns(
        {**file_order_cols, "_row_index": col("_metadata.row_index")}
    )

    file_row_counts = materialize(indexed_df.groupBy(*file_order_cols).count())
    offsets = running(
        file_row_counts,
        [],
        list(file_order_cols),
        {"_offset": total("count")},
        exclusive=True,
    ).fillna({"_offset": 0})
    with_offsets = indexed_df.join(broadcast_if_small(offsets), list(file_order_cols))
    return with_offsets.select(
        *df.columns, (col("_offset") + col("_row_index") + 1).alias(position)
    )
