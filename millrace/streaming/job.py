"""Configure and run streaming jobs: output locations, triggers and end-of-input handling."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.operators.blocks import MIN_BLOCK_ROWS_CONF
from millrace.operators.unions import union_all
from millrace.session import empty_dataframe, resolve_output_dir
from millrace.sources import folders
from millrace.sources.tables import file_stream_reader, read_stream
from millrace.streaming.micro_batch import MicroBatch, Step, StepRunner
from millrace.streaming.tables import IS_DELETED, AppendTable, UpsertTable

# Defaults for a job's query. Values already set on the session take precedence.
_STREAMING_DEFAULTS = {
    # Keyed state can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report adds a read before every write, costing a quarter of the run time.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, a small cached micro-batch is written as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sorting this many rows in one task is faster than planning extra stages to split them in every micro-batch.
    MIN_BLOCK_ROWS_CONF: "100000",
}
_SETTINGS_LOCK = threading.Lock()

_POLL_SECONDS = 5
_STATE_COLUMN = "_state"
_LOGGER = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Run settings for a streaming job. By default, the job treats the available input as complete and then stops.

    Attributes:
        output: Directory for the job's tables. Defaults to a new directory under ``spark.checkpoint.dir``.
        checkpoint: Directory for progress and state. Defaults to a subdirectory of ``output``. Reuse it to resume.
        interval: If set, keep running and poll for new files at this trigger interval.
        files_per_batch: Maximum number of files that a micro-batch reads from each input.
        keep_open: Stop after the available input, but leave windows and timers open for future input. Without this,
            a job that closes windows or fires timers rejects any input that arrives after the run.
    """

    output: str | None = None
    checkpoint: str | None = None
    interval: str | None = None
    files_per_batch: int | None = None
    keep_open: bool = False

    @property
    def ends_input(self) -> bool:
        return self.interval is None and not self.keep_open


RUN_ONCE = Run()


class Output(NamedTuple):
    """The filter condition and column selection for one of a stream's named outputs."""

    condition: Column
    columns: Sequence[Column | str]


class StreamJob:
    """A Structured Streaming query with its inputs and output tables. Methods that run it block until it stops.

    Args:
        has_clock_timeouts: Whether the job uses processing-time timeouts. These would trigger empty micro-batches
            indefinitely, so no-data micro-batches are disabled for runs without an interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        run_config: Run,
        *,
        has_clock_timeouts: bool = False,
    ):
        self._spark = spark
        self._name = name
        self._run = run_config
        self._has_clock_timeouts = has_clock_timeouts
        self._output = resolve_output_dir(spark, name, run_config.output)
        self._checkpoint = run_config.checkpoint or f"{self._output}/checkpoint"
        self._tables: list[AppendTable | UpsertTable] = []
        self._intake: DataStreamWriter | None = None

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        return read_stream(self._spark, data_dir, table, self._run.files_per_batch)

    def append_table(self, name: str) -> AppendTable:
        """Register and return an output table to which rows are appended exactly once."""
        self._tables.append(table := AppendTable(self._spark, f"{self._output}/{name}"))
        return table

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        """Register and return an output table whose rows are upserted by key."""
        self._tables.append(
            table := UpsertTable(self._spark, f"{self._output}/{name}", keys)
        )
        return table

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Write a stream to Spark's built-in exactly-once file sink, and return the table."""
        folder = f"{self._output}/{name}"
        writer = stream.writeStream.format("parquet").option("path", folder)
        self._run_query(writer, self._checkpoint, self._run.interval)
        return self._spark.read.schema(stream.schema).parquet(folder)

    def upsert(
        self, aggregated_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a table, and return the table. Late rows update existing results."""
        table = self.upsert_table(name, keys)
        self.each_batch(
            aggregated_df,
            lambda batch: table.write(batch.rows, batch.id),
            mode="update",
        )
        return table.read()

    def apply(
        self,
        changes_df: DataFrame,
        name: str,
        keys: Sequence[str],
        order_col: str | None = None,
    ) -> DataFrame:
        """Apply a change stream of upserts and deletes (flagged by ``is_deleted``) to a table, and return the table.

        Within a micro-batch, each key's last change by ``order_col`` wins. Without it, deletes sort before upserts.
        """
        table = self.upsert_table(name, keys)
        sort_key = col(order_col) if order_col else ~col(IS_DELETED)
        self.each_batch(
            changes_df, lambda batch: table.apply(batch.rows, batch.id, sort_key)
        )
        return table.read()

    def route(
        self, stream: DataFrame, outputs: Mapping[str, Output]
    ) -> dict[str, DataFrame]:
        """Append each row to every output whose condition it meets, and return the tables by name."""
        tables = {name: self.append_table(name) for name in outputs}

        def write_outputs(batch: MicroBatch) -> None:
            df = batch.cache_rows()
            for name, output in outputs.items():
                tables[name].write(
                    df.filter(output.condition).select(*output.columns), batch.id
                )

        self.each_batch(stream, write_outputs)
        return {name: table.read() for name, table in tables.items()}

    def each_batch(
        self,
        stream: DataFrame,
        step: Step,
        *,
        mode: str = "append",
        closes: bool = False,
        state: DataFrame | None = None,
    ) -> None:
        """Run ``step`` on every micro-batch. The step must write to all of its tables on every call.

        Args:
            closes: Whether the step needs an end-of-input signal.
            state: A stateful operator over ``stream``, whose updates are passed to the step as ``batch.state``.
        """
        if state is not None:
            stream, step, mode = *_union_with_state(stream, step, state), "update"
        self._run_steps(
            self._checkpoint, stream, step, mode, closes, self._run.interval
        )

    def relay(
        self,
        stream: DataFrame,
        prepare: Callable[[MicroBatch], DataFrame],
        *,
        mode: str = "append",
        closes: bool = False,
    ) -> DataFrame:
        """Apply ``prepare`` to each micro-batch and return the results as a stream for a downstream stateful operator.

        Spark allows no operators after ``foreachBatch``, so this runs a separate intake query into a staging table.
        Each step's rows are published atomically by a rename, and a retried step leaves them unchanged. Declare the
        tables that ``prepare`` writes before this call, and all other tables after it.
        """
        intake_dir = get_intake_checkpoint_dir(self._checkpoint)

        def publish_batch(batch: MicroBatch) -> None:
            prepared_df = prepare(batch)
            published_path = f"{intake_dir}/rows/step{batch.id}"
            if folders.glob_paths(self._spark, published_path):
                # Still evaluate the rows, so that any stateful operator rebuilds the state lost with the failed commit.
                prepared_df.write.mode("overwrite").format("noop").save()
            else:
                prepared_df.write.mode("overwrite").parquet(
                    temp_path := f"{intake_dir}/rows/_step{batch.id}"
                )
                folders.rename(self._spark, temp_path, published_path)

        writer = self._run_steps(
            intake_dir, stream, publish_batch, mode, closes, interval=None
        )
        if self._run.interval:
            self._intake = writer
        schema = self._spark.read.parquet(
            folders.glob_paths(self._spark, f"{intake_dir}/rows/step*")[0]
        ).schema
        return (
            file_stream_reader(self._spark)
            .schema(schema)
            .parquet(f"{intake_dir}/rows/step*")
        )

    def _run_steps(
        self,
        checkpoint: str,
        stream: DataFrame,
        step: Step,
        mode: str,
        closes: bool,
        interval: str | None,
    ) -> DataStreamWriter:
        runner = StepRunner(self._spark, f"{checkpoint}/steps")
        is_first_run = not folders.glob_paths(self._spark, f"{checkpoint}/query")
        self._refuse_tables_from(0 if is_first_run else runner.next_batch_id() + 1)
        ends_input = closes and self._run.ends_input
        if is_first_run and ends_input and not self._run.files_per_batch:
            runner.end_with_first_batch()
        writer = stream.writeStream.outputMode(mode).foreachBatch(
            lambda df, batch_id: runner.run(step, df, batch_id)
        )
        self._run_query(writer, checkpoint, interval)
        was_cancelled = folders.is_file(
            self._spark, f"{checkpoint}/query/offsets/{runner.next_batch_id()}"
        )
        finalize = (
            runner.close if ends_input and not was_cancelled else runner.create_tables
        )
        finalize(step, empty_dataframe(self._spark, stream.schema))
        return writer

    def _refuse_tables_from(self, first_unknown_batch_id: int) -> None:
        """Reject tables with batches unknown to this checkpoint, which would stay in place and be double-counted."""
        while self._tables:
            table = self._tables.pop()
            if any(
                batch_id >= first_unknown_batch_id for batch_id in table.batch_ids()
            ):
                raise ValueError(
                    f"{table.folder} was written with another checkpoint than {self._checkpoint}"
                )

    def _run_query(
        self, writer: DataStreamWriter, checkpoint: str, interval: str | None
    ) -> None:
        queries = [self._start(writer, checkpoint, interval)]
        try:
            if self._intake:
                queries.append(
                    self._start(
                        self._intake, get_intake_checkpoint_dir(checkpoint), interval
                    )
                )
            has_stopped, reported_batch_ids = False, set()
            while not has_stopped:
                has_stopped = any(
                    query.awaitTermination(_POLL_SECONDS) for query in queries
                )
                reported_batch_ids = self._report_expired(
                    queries[0], reported_batch_ids
                )
        finally:
            for query in queries:
                query.stop()

    def _start(
        self, writer: DataStreamWriter, checkpoint: str, interval: str | None
    ) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        required = {}
        if self._has_clock_timeouts and not interval:
            required["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        writer = writer.queryName(f"{self._name}-{uuid.uuid4().hex[:8]}")
        with _override_query_settings(self._spark, required):
            return writer.start(checkpointLocation=f"{checkpoint}/query")

    def _report_expired(
        self, query: StreamingQuery, reported_batch_ids: set[int]
    ) -> set[int]:
        """Log how many updates the watermark dropped, and record the count in the ``expired`` table.

        Returns the IDs of the non-empty batches that were checked.
        """
        progress = query.recentProgress
        for report in progress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark for operator in report.stateOperators
            )
            if num_dropped and report.batchId not in reported_batch_ids:
                _LOGGER.warning(
                    "%s dropped %d updates as too late in batch %d",
                    self._name,
                    num_dropped,
                    report.batchId,
                )
                count_df = self._spark.range(1).select(
                    lit(num_dropped).cast("long").alias("update_cnt")
                )
                AppendTable(self._spark, f"{self._output}/expired").write(
                    count_df, report.batchId
                )
        return {report.batchId for report in progress if report.numInputRows}


def get_intake_checkpoint_dir(checkpoint: str) -> str:
    """Return the checkpoint directory for the first of a job's two queries; see ``StreamJob.relay``."""
    return f"{checkpoint}/intake"


def _union_with_state(
    stream: DataFrame, step: Step, state: DataFrame
) -> tuple[DataFrame, Step]:
    """Union input rows with state updates, and wrap ``step`` to split them again.

    The batch is cached so that the stateful operator runs only once.
    """

    def split_and_run_step(batch: MicroBatch) -> None:
        combined_df = batch.cache_rows()
        is_input_row = col(_STATE_COLUMN).isNull()
        batch.rows, batch.state = combined_df.filter(is_input_row).drop(
            _STATE_COLUMN
        ), combined_df.filter(~is_input_row).select(f"{_STATE_COLUMN}.*")
        step(batch)

    # State goes first: Spark renames the columns of a union's first input, which would prevent reuse of a shared shuffle.
    return (
        union_all(state.select(struct("*").alias(_STATE_COLUMN)), stream),
        split_and_run_step,
    )


@contextmanager
def _override_query_settings(
    spark: SparkSession, required: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    with _SETTINGS_LOCK:
        original_settings = {
            setting: spark.conf.get(setting, None)
            for setting in _STREAMING_DEFAULTS | required
        }
        try:
            for setting, value in original_settings.items():
                spark.conf.set(
                    setting,
                    required.get(setting) or value or _STREAMING_DEFAULTS[setting],
                )
            yield
        finally:
            for setting, value in original_settings.items():
                if value is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, value)
