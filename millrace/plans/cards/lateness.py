"""Spending totals and sessions that late charges can update within the allowed lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from millrace.operators.firing import FIRING_KIND, fire_with_lateness
from millrace.operators.late_sessions import aggregate_sessions_with_lateness
from millrace.operators.measures import (
    aggregate,
    min_measure,
    merge_partials,
    row_count,
)
from millrace.operators.sessions import SESSION_BOUNDS
from millrace.operators.unions import union_all
from millrace.operators.watermarks import is_window_expired, with_watermark
from millrace.operators.windows import END, START, assign_windows, tumbling
from millrace.plans.cards.customers import ACCOUNT_KEY
from millrace.plans.cards.spending import spending
from millrace.sources.tables import read_table
from millrace.streaming.arrival import route_late_rows, assign_watermarks
from millrace.streaming.firing import fire_on_time_and_late
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.late_sessions import stream_session_firings
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.tables import IS_DELETED


def allowed_lateness_firings(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "1 minute",
    delay: str = "5 seconds",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Return all firings per account and window: the on-time result, and an update for each accepted late charge."""
    charges = with_watermark(
        read_table(spark, data_dir, "card_transactions"), "event_time", "seq", delay
    )
    return fire_with_lateness(
        charges, ACCOUNT_KEY, tumbling("event_time", size), "seq", lateness, spending()
    ).drop(END)


def allowed_lateness_live(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 minute",
    delay: str = "5 seconds",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Stream the firings of ``allowed_lateness_firings`` to an append-only changelog for downstream consumers."""
    job = StreamJob(spark, "allowed_lateness_live", run)
    charges = job.read(data_dir, "card_transactions").drop("arrived_at")
    windows = tumbling("event_time", size)
    options = {"delay": delay, "allowed_lateness": lateness, "table": "firings"}
    return fire_on_time_and_late(
        job, charges, ACCOUNT_KEY, "event_time", windows, spending(), **options
    ).read()


def late_updates_upsert(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    size: str = "1 minute",
    delay: str = "5 seconds",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Upsert spending totals per account and window, routing charges past the allowed lateness to ``dropped``."""
    job = StreamJob(spark, "late_updates_upsert", run)
    dropped_table = job.append_table("dropped")
    keys = [*ACCOUNT_KEY, START]

    def aggregate_accepted_charges(batch: MicroBatch) -> DataFrame:
        watermarked = assign_watermarks(batch, "event_time", delay).rows
        charges = assign_windows(watermarked, tumbling("event_time", size))
        return aggregate(
            route_late_rows(batch, charges, is_window_expired(lateness), dropped_table),
            keys,
            spending(),
        )

    partials = job.relay(
        job.read(data_dir, "card_transactions"), aggregate_accepted_charges
    )
    return job.upsert(merge_partials(partials, keys, spending()), "totals", keys)


def late_session_merges(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: str = "10 minutes",
    delay: str = "5 seconds",
    lateness: str = "30 minutes",
) -> DataFrame:
    """Sessionize each account's charges as a stream would under allowed lateness, counting those that merge sessions."""
    charges = with_watermark(
        read_table(spark, data_dir, "card_transactions"), "event_time", "seq", delay
    )
    measures = {"first_seq": min_measure("seq"), "txn_cnt": row_count()}
    sessions = aggregate_sessions_with_lateness(
        charges, ACCOUNT_KEY, "event_time", "seq", gap, lateness, measures
    )
    return sessions.select(
        "first_seq", "account_id", *SESSION_BOUNDS, "txn_cnt", "bridge_cnt"
    )


def session_revision_log(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    gap: str = "10 minutes",
    delay: str = "5 seconds",
    lateness: str = "30 minutes",
) -> DataFrame:
    """Log each account's sessions as they close, and again whenever a late charge extends or merges them.

    The ``sessions`` table holds the firings that have not been superseded. Charges that could only belong to a session
    that closed at least ``lateness`` ago are routed to ``dropped``.
    """
    job = StreamJob(spark, "session_revision_log", run)
    charges = job.read(data_dir, "card_transactions")
    session_updates = stream_session_firings(
        job, charges, ACCOUNT_KEY, "event_time", gap, delay, lateness
    )
    firings_table = job.append_table("firings")
    dropped_table = job.append_table("dropped")
    sessions_table = job.upsert_table("sessions", ["last_seq"])
    count_columns = [
        col("row_cnt").alias("txn_cnt"),
        F.size("replaces").cast("long").alias("replaced_cnt"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.cache_rows()
        is_firing = col("dropped").isNull()
        firings = rows.filter(is_firing).select(
            "last_seq", "account_id", *SESSION_BOUNDS, FIRING_KIND, *count_columns
        )
        tombstones = rows.select(
            explode("replaces").alias("last_seq"), lit(True).alias(IS_DELETED)
        )
        firings_table.write(firings, batch.id)
        sessions_table.apply(
            union_all(firings.withColumn(IS_DELETED, lit(False)), tombstones),
            batch.id,
            col(IS_DELETED),
        )
        dropped_table.write(rows.filter(~is_firing).select("dropped.*"), batch.id)

    job.each_batch(session_updates, process_batch)
    return firings_table.read()
