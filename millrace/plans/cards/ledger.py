"""Running totals per account, backfilled from stored history and continued on the live stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, when

from millrace.functions.numbers import to_cents
from millrace.operators.measures import (
    Measures,
    aggregate,
    to_partial_columns,
    first_row,
    max_measure,
    merge_partials,
    total,
)
from millrace.operators.rolling import running
from millrace.operators.unions import union_all
from millrace.plans.cards.customers import ACCOUNT_KEY
from millrace.sources.tables import file_stream_reader, read_table
from millrace.streaming.arrival import update_running_max, validate_arrival_order
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_running_totals
from millrace.streaming.tables import BEFORE_FIRST_BATCH, AppendTable

_BACKFILL_BATCH_ID = BEFORE_FIRST_BATCH - 1


def account_ledger_handover(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    handover: str = "2024-02-29T00:00:00Z",
) -> DataFrame:
    """Write each charge with its account's running total, and the seq and event time of the account's first charge.

    Charges that precede the first one to arrive at or after ``handover`` are historical. The first run backfills them
    as a batch, and the resulting ``opening_totals`` bootstrap the stream's state.
    """
    job = StreamJob(spark, "account_ledger_handover", run)
    ledger_table = job.append_table("ledger")
    opening_totals_table = job.append_table("opening_totals")
    live_seq = when(col("arrived_at") >= lit(handover).cast("timestamp"), col("seq"))
    total_measures = {"total_cents": total(to_cents("amount"))}
    first_measures = {"first": first_row("seq", "event_time")}
    if not opening_totals_table.batch_ids():
        _backfill(
            read_table(spark, data_dir, "card_transactions"),
            live_seq,
            total_measures | first_measures,
            ledger_table,
            opening_totals_table,
        )

    def process_batch(batch: MicroBatch) -> None:
        entries = update_running_totals(
            batch,
            validate_arrival_order(batch),
            ACCOUNT_KEY,
            ["seq"],
            total_measures,
            first_measures,
        )
        # The stored history may end before the handover, in which case the handover occurs mid-stream.
        inverted_min_live_seq = update_running_max(
            batch, "handover_earliness", bitwise_not(live_seq)
        )
        ledger_table.write(
            _select_ledger_entries(
                entries,
                (
                    lit(False)
                    if inverted_min_live_seq is None
                    else col("seq") >= ~inverted_min_live_seq
                ),
            ),
            batch.id,
        )

    opening_totals = opening_totals_table.read()
    charges = job.read(data_dir, "card_transactions")
    if (
        last_backfilled_seq := opening_totals.agg(F.max("last_seq")).first()[0]
    ) is not None:
        charges = charges.filter(col("seq") > last_backfilled_seq)
    opening_stream = (
        file_stream_reader(spark)
        .schema(opening_totals.schema)
        .parquet(opening_totals_table.batch_folder(_BACKFILL_BATCH_ID))
    )
    partials = union_all(
        opening_stream,
        charges.withColumns(to_partial_columns(total_measures | first_measures)),
    )
    job.each_batch(
        charges,
        process_batch,
        state=merge_partials(partials, ACCOUNT_KEY, total_measures | first_measures),
    )
    return ledger_table.read()


def _backfill(
    charges: DataFrame,
    live_seq: Column,
    measures: Measures,
    ledger_table: AppendTable,
    opening_totals_table: AppendTable,
) -> None:
    """Write the historical ledger entries, then the opening totals, which mark the backfill as complete."""
    if (first_live_seq := charges.agg(F.min(live_seq)).first()[0]) is not None:
        charges = charges.filter(col("seq") < first_live_seq)
    ledger_table.write(
        _select_ledger_entries(
            running(charges, ACCOUNT_KEY, ["seq"], measures), lit(False)
        ),
        _BACKFILL_BATCH_ID,
    )
    opening_totals_table.write(
        aggregate(charges, ACCOUNT_KEY, {**measures, "last_seq": max_measure("seq")}),
        _BACKFILL_BATCH_ID,
    )


def _select_ledger_entries(running_totals: DataFrame, is_live: Column) -> DataFrame:
    first_charge_columns = (
        col("first")[name].alias(f"first_{name}") for name in ("seq", "event_time")
    )
    return running_totals.select(
        "seq",
        "account_id",
        is_live.alias("is_live"),
        "total_cents",
        *first_charge_columns,
    )
