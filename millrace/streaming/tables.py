"""Parquet tables with exactly-once writes from ``foreachBatch``.

Spark retries a micro-batch with the same ID and rows if it fails before committing. To keep writes idempotent, each
micro-batch overwrites a directory named after its ID, and reads only data written by lower IDs.
"""

import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from millrace.functions.times import instant
from millrace.operators.rolling import first_per_key
from millrace.operators.skew import join_on_group
from millrace.operators.unions import union_all
from millrace.sources import folders

BATCH = "batch"
IS_DELETED = "is_deleted"

# Batch ID used to create empty tables for a job that has not received any input yet.
BEFORE_FIRST_BATCH = -1


class AppendTable:
    """An append-only table partitioned by batch ID. Its directory can be read by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._schema: StructType | None = None
        self.folder = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch, overwriting any earlier attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self.batch_folder(batch_id))
        self._schema = df.schema

    def read(self, *, before: int | None = None) -> DataFrame | None:
        """Read all completed micro-batches, or only those with an ID below ``before``. Returns ``None`` if none exist."""
        df = self.read_batches(self.batch_ids(before))
        return None if df is None else df.drop(BATCH)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame | None:
        """Read the given micro-batches, including the ``batch`` partition column."""
        if not batch_ids:
            return None
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        df = reader.option("basePath", self.folder).parquet(
            *map(self.batch_folder, batch_ids)
        )
        return df.withColumn(BATCH, col(BATCH).cast("long"))

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of the micro-batches whose writes have completed."""
        success_markers = folders.glob_paths(
            self._spark, f"{self.batch_folder('*')}/_SUCCESS"
        )
        completed_ids = sorted(
            int(re.search(r"(-?\d+)/_SUCCESS$", marker)[1])
            for marker in success_markers
        )
        return [
            batch_id
            for batch_id in completed_ids
            if before is None or batch_id < before
        ]

    def batch_folder(self, batch_id: int | str) -> str:
        """Return the partition directory of a micro-batch."""
        return f"{self.folder}/{BATCH}={batch_id}"


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each micro-batch writes only its changed rows, and reads select the latest version of each key. Every
    ``snapshot_every`` micro-batches, the changes are compacted into a snapshot if they amount to at least 10% of the
    previous snapshot's rows. This keeps reads fast without rewriting a large table for only a few changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.folder = path
        self.keys = list(keys)
        self._changes = AppendTable(spark, f"{path}/changes")
        self._snapshots = AppendTable(spark, f"{path}/snapshots")
        self._snapshot_every = snapshot_every
        self._own_folders = folders.OwnedDirectoryTracker(spark)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, reading its key columns from the schema metadata."""
        changes = AppendTable(spark, f"{path}/changes")
        latest_batch = changes.read_batches(changes.batch_ids()[-1:])
        if latest_batch is None:
            raise FileNotFoundError(f"There is no upsert table in {path}")
        return cls(spark, path, latest_batch.schema[IS_DELETED].metadata["keys"])

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the current rows, or ``None`` if nothing has been written.

        Args:
            before: Read the table as of the start of this micro-batch.
            matching: Semi-join the table with this DataFrame on all of its columns, which must be key columns.
        """
        snapshot_ids, change_ids = self._pieces(before)
        if not snapshot_ids and not change_ids:
            return None
        versions = union_all(
            self._snapshots.read_batches(snapshot_ids),
            self._changes.read_batches(change_ids),
        )
        if matching is not None:
            in_range = versions.filter(_key_range_filter(matching))
            versions = join_on_group(
                in_range, matching.distinct(), matching.columns, "left_semi"
            )
        if len(snapshot_ids) + len(change_ids) > 1:
            latest_versions = first_per_key(
                versions.withColumn("_age", -col(BATCH)), self.keys, "_age"
            )
            versions = latest_versions.select(*versions.columns)
        return versions.filter(~col(IS_DELETED)).drop(BATCH, IS_DELETED)

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of the micro-batches whose change files are still retained."""
        return self._changes.batch_ids()

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a micro-batch."""
        return (
            self._changes.read_batches([batch_id])
            .filter(~col(IS_DELETED))
            .drop(BATCH, IS_DELETED)
        )

    def write(
        self, df: DataFrame, batch_id: int, *, replacing: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df``, which must have unique keys. Call this once per micro-batch.

        ``replacing`` holds existing rows that ``df`` fully supersedes: those whose key is missing from ``df`` are
        deleted, and unchanged rows are not rewritten.
        """
        changes = (
            df if IS_DELETED in df.columns else df.withColumn(IS_DELETED, lit(False))
        )
        if replacing is not None:
            changes = self._difference(replacing.select(*df.columns), df)
        self._store(self._changes, changes, batch_id)
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            self._snapshot(batch_id - 1)

    def apply(self, changes: DataFrame, batch_id: int, order_by: Column) -> None:
        """Apply each key's latest change by ``order_by``: a delete if ``is_deleted`` is set, otherwise an upsert."""
        latest_changes = changes.groupBy(*self.keys).agg(
            max_by(struct("*"), order_by).alias("_last")
        )
        self.write(latest_changes.select("_last.*"), batch_id)

    def _difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined = union_all(
            old_df.select(*self.keys, struct("*").alias("_old")),
            new_df.select(*self.keys, struct("*").alias("_new")),
        )
        paired = combined.groupBy(*self.keys).agg(
            *(any_value(side, True).alias(side) for side in ("_old", "_new"))
        )
        changed = paired.filter(~col("_old").eqNullSafe(col("_new")))
        return changed.withColumn("_row", coalesce("_new", "_old")).select(
            "_row.*", isnull("_new").alias(IS_DELETED)
        )

    def _pieces(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch ID of the latest snapshot, if any, and the batch IDs of the changes after it."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=BEFORE_FIRST_BATCH - 1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _snapshot(self, batch_id: int) -> None:
        """Write a full snapshot as of a micro-batch that is already committed, and therefore immutable."""
        snapshot_ids, change_ids = self._pieces(before=batch_id + 1)
        snapshot = self._snapshots.read_batches(snapshot_ids)
        changes = self._changes.read_batches(change_ids)
        if changes is None or (
            snapshot is not None and changes.count() * 10 < snapshot.count()
        ):
            return
        current = self.read(before=batch_id + 1).withColumn(IS_DELETED, lit(False))
        # Sort by key so that key-range reads can skip most of the snapshot.
        self._store(self._snapshots, current.orderBy(*self.keys), batch_id)
        # Retain the previous snapshot and its changes for readers that are still using them.
        self._own_folders.remove_before(max(snapshot_ids, default=0))

    def _store(self, table: AppendTable, df: DataFrame, batch_id: int) -> None:
        self._own_folders.claim(table.batch_folder(batch_id), batch_id)
        table.write(df.withMetadata(IS_DELETED, {"keys": self.keys}), batch_id)


def _key_range_filter(keys: DataFrame) -> Column:
    """Build a min/max filter on the timestamp and ID columns of ``keys``. Batch keys are recent, so it skips old files."""
    dtypes = {
        name: dtype for name, dtype in keys.dtypes if dtype in ("bigint", "timestamp")
    }
    condition = lit(True)
    if not dtypes:
        return condition
    numeric_cols = (
        unix_micros(name) if dtype == "timestamp" else col(name)
        for name, dtype in dtypes.items()
    )
    key_ranges = keys.agg(
        *(array(F.min(column), F.max(column)) for column in numeric_cols)
    ).first()
    for (name, dtype), bounds in zip(dtypes.items(), key_ranges, strict=True):
        condition &= col(name).between(
            *map(instant if dtype == "timestamp" else lit, bounds)
        ) | isnull(name)
    return condition
