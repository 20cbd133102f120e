"""Micro-batch execution for ``foreachBatch`` jobs, with time progress and pending rows carried over between batches.

State that needs keyed lookups or grows with history does not belong here. Use Spark's state store for that.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from millrace.operators.unions import union_all
from millrace.sources import folders
from millrace.streaming.tables import BATCH, BEFORE_FIRST_BATCH, AppendTable


class InputClosedError(RuntimeError):
    """Raised when input arrives for a job that has already closed its windows and fired its timers."""


@dataclass
class MicroBatch:
    """The input rows and context of one micro-batch.

    Attributes:
        is_last: True for the final batch, which ends the input and closes all windows.
        marks: Small progress markers, such as the maximum event time. Updates are persisted for the next batch.
        state: Output of the job's stateful operator for the keys in this batch, if the job has one.
        row_total: The row count, if ``merge_feeds`` has computed it.
    """

    id: int
    rows: DataFrame
    is_last: bool
    marks: dict[str, Any]
    _folder: str
    state: DataFrame | None = None
    row_total: int | None = None
    _cached: list[DataFrame] = field(default_factory=list)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache an expensive result until the batch ends. Spark recomputes any partitions lost with an executor."""
        self._cached.append(df.persist())
        return df

    def cache_rows(self) -> DataFrame:
        """Return the input rows, caching them if needed so that the source is read only once."""
        if self.state is None and not self.rows.is_cached:
            self.cache(self.rows)
        return self.rows

    def release(self) -> None:
        """Unpersist all DataFrames cached by this batch."""
        for df in reversed(self._cached):
            df.unpersist()

    def held(self, name: str, like: DataFrame) -> DataFrame | None:
        """Read the previous batch's carryover rows using the schema of ``like``, or ``None`` for the first batch."""
        if self.id <= 0:
            return None
        return like.sparkSession.read.schema(like.schema).parquet(
            f"{_handover_path(self._folder, self.id - 1)}/{name}"
        )

    def with_held(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the rows carried over from the previous batch."""
        return union_all(rows, self.held(name, like=rows))

    def hold(self, name: str, rows: DataFrame) -> None:
        """Carry rows over to the next batch. They are rewritten every batch, so use this only for short-lived state."""
        if not self.is_last:
            rows.write.mode("overwrite").parquet(
                f"{_handover_path(self._folder, self.id)}/{name}"
            )

    def wait_for(
        self, name: str, rows: DataFrame, position: Column, threshold: int | None
    ) -> DataFrame:
        """Buffer rows until a non-decreasing ``threshold`` reaches their ``position``, and return those now due.

        Suitable for long-lived buffers: each row is written once, and is only read when the threshold advances.
        """
        backlog = AppendTable(rows.sparkSession, f"{self._folder}/backlog/{name}")
        previous_threshold, oldest_batch_id = self.marks.get(name, (None, self.id))
        is_due = (
            lit(self.is_last)
            if threshold is None
            else (position <= threshold) | self.is_last
        )
        if not self.is_last:
            backlog.write(rows.filter(~is_due), self.id)
        pending = None
        if oldest_batch_id < self.id and (
            self.is_last or threshold != previous_threshold
        ):
            pending = backlog.read_batches(range(oldest_batch_id, self.id))
            if previous_threshold is not None:
                pending = pending.filter(position > previous_threshold)
            oldest_batch_id = (
                pending.filter(~is_due)
                .agg(coalesce(F.min(BATCH), lit(self.id)))
                .first()[0]
            )
        self.marks[name] = (threshold, self.id + 1 if self.is_last else oldest_batch_id)
        return union_all(rows, pending).filter(is_due).select(rows.columns)


Step = Callable[[MicroBatch], None]


class StepRunner:
    """Runs the micro-batches of one query, storing carryover state in a directory next to its checkpoint."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._folder = state_dir
        self._own_folders = folders.OwnedDirectoryTracker(spark)

    def begin(
        self, rows: DataFrame, batch_id: int, *, is_last: bool = False
    ) -> MicroBatch:
        """Create a ``MicroBatch`` with the progress markers saved by the previous batch."""
        marks = (
            json.loads(folders.read_text(self._spark, self._marks_file(batch_id - 1)))
            if batch_id > 0
            else {}
        )
        return MicroBatch(batch_id, rows, is_last, marks, self._folder)

    def run(self, step: Step, rows: DataFrame, batch_id: int) -> None:
        """Run ``step`` on a micro-batch, or raise ``InputClosedError`` if the input was closed before that batch."""
        end_marker = self._ending()
        if end_marker and batch_id >= end_marker["batches"]:
            raise InputClosedError(
                "An earlier run took its input as complete and published final results, so more input can't be added. "
                "Run with keep_open while more may come, or start again with a new output folder."
            )
        self._run(
            step,
            self.begin(rows, batch_id, is_last=batch_id == end_marker.get("last_step")),
        )

    def end_with_first_batch(self) -> None:
        """Mark the first micro-batch as final, so that a backfill avoids carrying state over to a closing batch."""
        folders.write_text(
            self._spark, self._ending_file(), json.dumps({"batches": 1, "last_step": 0})
        )

    def close(self, step: Step, empty_df: DataFrame) -> None:
        """Close the input by running an empty final batch, unless the final batch has already completed."""
        next_id = self.next_batch_id()
        if next_id <= self._ending().get("last_step", next_id):
            folders.write_text(
                self._spark,
                self._ending_file(),
                json.dumps({"batches": next_id, "last_step": next_id}),
            )
            self._run(step, self.begin(empty_df, next_id, is_last=True))

    def create_tables(self, step: Step, empty_df: DataFrame) -> None:
        """Create empty output tables if the job has not processed any input yet."""
        if self.next_batch_id() == 0:
            self._run(step, self.begin(empty_df, BEFORE_FIRST_BATCH))

    def next_batch_id(self) -> int:
        """Return the ID following that of the last completed batch."""
        marker_paths = folders.glob_paths(self._spark, self._marks_file("*"))
        return max((int(path.split("/")[-2]) for path in marker_paths), default=-1) + 1

    def _run(self, step: Step, batch: MicroBatch) -> None:
        self._own_folders.claim(_handover_path(self._folder, batch.id), batch.id)
        try:
            step(batch)
        finally:
            batch.release()
        folders.write_text(
            self._spark, self._marks_file(batch.id), json.dumps(batch.marks)
        )
        self._own_folders.remove_before(batch.id - 1)

    def _ending(self) -> dict[str, int]:
        is_closed = folders.is_file(self._spark, self._ending_file())
        return (
            json.loads(folders.read_text(self._spark, self._ending_file()))
            if is_closed
            else {}
        )

    def _ending_file(self) -> str:
        return f"{self._folder}/end_of_input.json"

    def _marks_file(self, batch_id: int | str) -> str:
        return f"{_handover_path(self._folder, batch_id)}/marks.json"


def _handover_path(state_dir: str, batch_id: int | str) -> str:
    return f"{state_dir}/handover/{batch_id}"
