"""Card spending by window, session and account."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from millrace.functions.numbers import to_cents, is_finite
from millrace.operators.firing import FIRING_NO
from millrace.operators.iteration import PASS_NO, iterate
from millrace.operators.measures import (
    Measures,
    max_measure,
    max_by_row,
    min_measure,
    row_count,
    min_by_row,
    total,
)
from millrace.operators.ranking import RANK, descending_order, top_k
from millrace.operators.sessions import SESSION_START
from millrace.operators.windows import (
    END,
    START,
    aggregate_windows,
    pane_size,
    result_time,
    sliding,
    tumbling,
)
from millrace.plans.cards.customers import ACCOUNT_KEY
from millrace.sources.tables import read_table
from millrace.streaming.firing import fire_count_windows
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import track_previous_rows
from millrace.streaming.sessions import stream_session_changelog
from millrace.streaming.windows import (
    update_chained_windows,
    with_state_expiry,
    update_sliding_windows,
)


def spending() -> Measures:
    """Return measures for the transaction count (``txn_cnt``) and total amount (``amount_cents``)."""
    return {"txn_cnt": row_count(), "amount_cents": total(to_cents("amount"))}


def window_all(
    spark: SparkSession, data_dir: str, *, size: str = "5 seconds"
) -> DataFrame:
    """Aggregate spending across all accounts per tumbling window."""
    transactions = read_table(spark, data_dir, "card_transactions")
    totals = aggregate_windows(
        transactions, [], tumbling("event_time", size), spending()
    )
    return totals.select(START, result_time().alias("result_time"), *spending())


def window_min_max_by(
    spark: SparkSession, data_dir: str, *, size: str = "1 hour"
) -> DataFrame:
    """Return the smallest and largest transaction per account and window. The earliest arrival wins ties."""
    transactions = read_table(spark, data_dir, "card_transactions").filter(
        is_finite("amount")
    )
    extremes = {
        "min": min_by_row("amount", "seq", "event_time"),
        "max": max_by_row("amount", "seq", "event_time"),
    }

    def to_labelled_struct(extreme: str) -> Column:
        fields = (
            col(extreme)[name].alias(name) for name in ("seq", "event_time", "amount")
        )
        return struct(lit(extreme).alias("extreme"), *fields)

    windows = aggregate_windows(
        transactions, ACCOUNT_KEY, tumbling("event_time", size), extremes
    )
    return windows.select(
        "account_id", START, inline(array(*map(to_labelled_struct, extremes)))
    )


def window_sliding(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 hour",
    slide: str = "30 minutes",
    offset: str = "15 minutes",
    max_delay: str | None = None,
) -> DataFrame:
    """Upsert spending per account and sliding window from the transaction stream."""
    job = StreamJob(spark, "window_sliding", run)
    transactions = with_state_expiry(
        job.read(data_dir, "card_transactions"), "event_time", max_delay
    )
    totals = aggregate_windows(
        transactions,
        ACCOUNT_KEY,
        sliding("event_time", size, slide, offset),
        spending(),
    )
    return job.upsert(totals.drop(END), "spending", [*ACCOUNT_KEY, START])


def window_session(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, gap: str = "10 minutes"
) -> DataFrame:
    """Maintain spending per account and session window. A late transaction may extend or merge sessions."""
    job = StreamJob(spark, "window_session", run)
    transactions = job.read(data_dir, "card_transactions").select(
        "account_id", "event_time", "amount"
    )
    changelog = stream_session_changelog(
        job, transactions, ACCOUNT_KEY, "event_time", gap, spending()
    )
    return job.apply(changelog, "sessions", [*ACCOUNT_KEY, SESSION_START])


def fire_and_purge(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, every: int = 5
) -> DataFrame:
    """Sum each account's streamed transactions in count windows of ``every`` rows. Partial windows are not emitted."""
    job = StreamJob(spark, "fire_and_purge", run)
    totals_table = job.append_table("totals")
    measures = {
        "first_seq": min_measure("seq"),
        "last_seq": max_measure("seq"),
        "amount_cents": total(to_cents("amount")),
    }

    def process_batch(batch: MicroBatch) -> None:
        complete_windows = fire_count_windows(
            batch, ACCOUNT_KEY, "seq", measures, every
        )
        totals_table.write(
            complete_windows.select("account_id", FIRING_NO, *measures), batch.id
        )

    transactions = job.read(data_dir, "card_transactions").select(
        "seq", "account_id", "amount"
    )
    job.each_batch(
        transactions,
        process_batch,
        state=track_previous_rows(transactions, ACCOUNT_KEY, ["seq"], every),
    )
    return totals_table.read()


def window_top_k(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "5 seconds",
    top: int = 3,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain a ranking of the top-spending accounts in each window of the transaction stream."""
    job = StreamJob(spark, "window_top_k", run)
    account_sums = job.upsert_table("account_sums", [START, *ACCOUNT_KEY])
    ranking = job.upsert_table("ranking", [START, RANK])

    def rank_accounts(accounts: DataFrame) -> DataFrame:
        ranked = top_k(
            accounts, [START], descending_order("amount_cents", "account_id"), top
        )
        return ranked.select(START, RANK, "account_id", "amount_cents")

    def process_batch(batch: MicroBatch) -> None:
        account_sums.write(batch.rows, batch.id)
        update_chained_windows(batch, account_sums, ranking, rank_accounts)

    transactions = with_state_expiry(
        job.read(data_dir, "card_transactions"), "event_time", max_delay
    )
    sums = aggregate_windows(
        transactions,
        ACCOUNT_KEY,
        tumbling("event_time", size),
        {"amount_cents": total(to_cents("amount"))},
    )
    job.each_batch(sums.drop(END), process_batch, mode="update")
    return ranking.read()


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "12 hours",
    slide: str = "1 hour",
    sketch_bits: int = 14,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain an approximate distinct account count and an exact transaction count per sliding window.

    The state is one HyperLogLog sketch per slide. A 14-bit sketch uses at most 16 KB, with about 0.8% relative error.
    """
    job = StreamJob(spark, "approx_active_accounts", run)
    panes = job.upsert_table("panes", [START])
    activity = job.upsert_table("activity", [START])
    distinct_accounts = hll_sketch_estimate(hll_union_agg("accounts"))
    agg_exprs = [
        F.sum("txn_cnt").alias("txn_cnt"),
        distinct_accounts.alias("account_cnt"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        panes.write(batch.rows, batch.id)
        update_sliding_windows(batch, panes, activity, size, slide, agg_exprs)

    transactions = job.read(data_dir, "card_transactions").filter(
        col("account_id").isNotNull()
    )
    sketches = (
        with_state_expiry(transactions, "event_time", max_delay)
        .groupBy(tumbling("event_time", pane_size(size, slide)))
        .agg(
            count("*").alias("txn_cnt"),
            hll_sketch_agg("account_id", sketch_bits).alias("accounts"),
        )
    )
    job.each_batch(
        sketches.select(col("window.start").alias(START), "txn_cnt", "accounts"),
        process_batch,
        mode="update",
    )
    return activity.read()


def iterate_until_settled(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    min_instalment_cents: int = 2500,
) -> DataFrame:
    """Settle each streamed transaction in instalments of half the remaining balance, and store the instalment count.

    An instalment is never below the minimum, and the first is always paid, so ``final_cents`` is at most 0.
    """
    if min_instalment_cents < 1:
        raise ValueError(
            "A charge is only ever settled if the minimum instalment is at least one cent"
        )
    job = StreamJob(spark, "iterate_until_settled", run)
    settled = iterate(
        job.read(data_dir, "card_transactions").select(
            "seq", to_cents("amount").alias("balance")
        ),
        ["balance"],
        body=lambda balance: {
            "balance": balance - np.maximum(balance // 2, min_instalment_cents)
        },
        feed_back=lambda balance: balance > 0,
        every_pass=False,
    )
    result_columns = [
        col(PASS_NO).alias("pass_cnt"),
        col("balance").alias("final_cents"),
    ]
    return job.append(settled.select("seq", *result_columns), "settlements")
