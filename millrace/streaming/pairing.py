"""One-to-one matching of rows from two feeds, with unmatched rows buffered in Spark's state store."""

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, desc, inline, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.numbers import floor_div
from millrace.operators.blocks import ENDS_BLOCK
from millrace.operators.joins import flag_pairs, pair_one_to_one
from millrace.operators.ranking import top_k
from millrace.operators.skew import broadcast_if_small
from millrace.operators.unions import INPUT, union_all
from millrace.session import materialize
from millrace.streaming.arrival import SEQ, merge_feeds
from millrace.streaming.job import StreamJob, get_intake_checkpoint_dir
from millrace.streaming.micro_batch import MicroBatch, StepRunner
from millrace.streaming.packing import serialize_columns, deserialize_columns
from millrace.streaming.tables import BEFORE_FIRST_BATCH, AppendTable

# Adjacent IDs tend to arrive together, so they share a state store entry to reduce the number of Python calls.
_IDS_PER_STATE_ENTRY = 256
# The intake query writes the pairs of its first micro-batch under a batch ID that the stateful query never uses.
_INITIAL_STATE_BATCH_ID = BEFORE_FIRST_BATCH - 1


def pair_feeds(
    job: StreamJob, stream: DataFrame, key: str, first: str, second: str, table: str
) -> AppendTable:
    """Apply ``pair_one_to_one`` to two connected feeds with an integer ``key``, appending the pairs to ``table``.

    Each micro-batch is first paired as if no rows were pending. If a pending row matches a key's first new row, the
    pairs shift by one for as long as the feeds alternate. The stateful function therefore needs only one summary per
    key and micro-batch, regardless of the key's row count, and only reports which keys shift.
    """

    def build_candidates_and_summaries(batch: MicroBatch) -> DataFrame:
        # No rows are pending or buffered before the first micro-batch, which is often an entire backfill.
        has_history = batch.id != 0
        ready_rows = merge_feeds(batch, [first, second])
        rows = flag_pairs(
            ready_rows,
            [key],
            SEQ,
            first,
            second,
            row_total=None if has_history else batch.row_total,
        )
        is_pair_candidate = col("is_pair") | (col("is_leading") & has_history)
        # Without history, a key that ends in a pair needs no summary. The last row of a split key isn't known yet.
        is_summary_candidate = col(ENDS_BLOCK) & (
            ~col("is_pair") | col("is_split") | has_history
        )
        rows = batch.cache(rows.where(is_pair_candidate | is_summary_candidate))
        summaries = _get_latest_rows(
            rows.where(is_summary_candidate), key, second
        ).select(
            key,
            "is_pair",
            "is_leading",
            "opening_input",
            INPUT,
            serialize_columns(*stream.columns).alias("last_row"),
        )
        side_cols = (
            coalesce(name, f"previous.{name}").alias(name) for name in (first, second)
        )
        candidates = rows.where(is_pair_candidate).select(
            key, "is_pair", "is_leading", *side_cols
        )
        if not has_history:
            # No shift is possible, so the pairs are final and only unmatched rows are sent to the stateful query.
            initial_pairs_table.write(
                candidates.select(key, first, second), _INITIAL_STATE_BATCH_ID
            )
            summaries = summaries.where("NOT is_pair")
            candidates = candidates.limit(0)
        return union_all(summaries, candidates).withColumn("step", lit(batch.id))

    def write_pairs(batch: MicroBatch) -> None:
        matched = batch.state.select(
            "step", deserialize_columns("row", stream.schema).alias("taken")
        ).select("*", f"taken.{key}")
        candidates = batch.rows.join(broadcast_if_small(matched), [key, "step"], "left")
        completed = candidates.where(
            col("is_pair") != (col("is_leading") & col("taken").isNotNull())
        )
        side_cols = (
            coalesce(name, f"taken.{name}").alias(name) for name in (first, second)
        )
        pairs_table.write(completed.select(key, *side_cols), batch.id)

    initial_pairs_table = job.append_table(table)
    staged = job.relay(stream, build_candidates_and_summaries, closes=True)
    summaries = staged.where("last_row IS NOT NULL").select(
        floor_div(col(key), _IDS_PER_STATE_ENTRY).alias("id_range"),
        *("step", key, "opening_input", "is_leading", "is_pair", INPUT, "last_row"),
    )
    matched_rows = summaries.groupBy("id_range").applyInPandasWithState(
        _update_pending_rows,
        outputStructType="step INT, row STRING",
        stateStructType="waiting ARRAY<STRUCT<id: BIGINT, input: STRING, row: STRING>>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    pairs_table = job.append_table(table)
    candidate_rows = staged.where("last_row IS NULL").select(
        key, "step", "is_pair", "is_leading", first, second
    )
    job.each_batch(candidate_rows, write_pairs, state=matched_rows)
    return pairs_table


def read_unpaired_rows(
    checkpoint_dir: str, empty_df: DataFrame, key: str, first: str, second: str
) -> DataFrame:
    """Read the unmatched rows from a ``pair_feeds`` checkpoint without modifying it.

    The job must have caught up before stopping, as a run without a trigger interval does. ``empty_df`` is an empty
    DataFrame with the schema of its connected input. Rows buffered for a slower feed are paired as if the input
    ended now.
    """
    spark = empty_df.sparkSession
    state_entries = spark.read.format("statestore").load(f"{checkpoint_dir}/query")
    pending = state_entries.select(inline("value.groupState.waiting")).select(
        deserialize_columns("row", empty_df.schema).alias("row")
    )
    intake_runner = StepRunner(
        spark, f"{get_intake_checkpoint_dir(checkpoint_dir)}/steps"
    )
    buffered = merge_feeds(
        batch := intake_runner.begin(
            empty_df, intake_runner.next_batch_id(), is_last=True
        ),
        [first, second],
    )
    batch.release()
    observation = Observation()
    materialized = materialize(
        union_all(pending.select("row.*"), buffered).observe(
            observation, count("*").alias("rows")
        )
    )
    rows = pair_one_to_one(
        materialized, [key], SEQ, first, second, row_total=observation.get["rows"]
    )
    return (
        _get_latest_rows(rows, key, second)
        .where("NOT is_pair")
        .select(empty_df.columns)
    )


def _get_latest_rows(df: DataFrame, key: str, second: str) -> DataFrame:
    return top_k(df, [key], [desc(SEQ), (col(INPUT) == second).desc()], 1)


def _update_pending_rows(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the pending rows for a range of IDs, and emit those that were matched."""
    pending = (
        {key: (side, row) for key, side, row in state.get[0]} if state.exists else {}
    )
    matched = []
    summaries = sorted(
        chain.from_iterable(chunk.to_numpy(object).tolist() for chunk in chunks)
    )
    for (
        _,
        batch_id,
        key,
        opening_side,
        is_leading,
        is_pair,
        last_side,
        last_row,
    ) in summaries:
        side, row = pending.pop(key, (opening_side, None))
        if is_shifted := side != opening_side:
            matched.append((batch_id, row))
        if is_pair == (is_shifted and is_leading):
            pending[key] = last_side, last_row
    if pending:
        state.update(([(key, *entry) for key, entry in pending.items()],))
    elif state.exists:
        state.remove()
    if matched:
        yield pd.DataFrame(matched, columns=["step", "row"], dtype=object)
