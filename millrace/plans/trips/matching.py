"""Stateful matching of the ride and fare streams."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from millrace.functions.times import duration_to_micros
from millrace.operators.measures import aggregate, first_row, last_row
from millrace.operators.rolling import first_per_key
from millrace.operators.unions import INPUT, connect, union_all
from millrace.session import empty_dataframe
from millrace.sources.tables import SCHEMAS
from millrace.streaming.arrival import WatermarkedRows, latest_time
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.keyed_logic import (
    NUM_BUCKETS,
    ConnectedLogic,
    KeyContext,
    run_keyed_logic,
)
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.pairing import pair_feeds, read_unpaired_rows

_RIDE_KEY = ["ride_id"]
_FEEDS = ("ride", "fare")
_TABLES = ("taxi_rides", "taxi_fares")


def ride_fare_pairing(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Pair each ride's START with its fare, in either arrival order, and store both full records.

    A match consumes both rows. An unmatched row stays in state indefinitely, unless a resent row replaces it.
    """
    job = StreamJob(spark, "ride_fare_pairing", run)
    feeds = _connect_starts_and_fares(*(job.read(data_dir, table) for table in _TABLES))
    pairs_table = pair_feeds(job, feeds, "ride_id", *_FEEDS, table="pairs")
    return pairs_table.read().select(
        col("ride.seq").alias("ride_seq"),
        col("fare.seq").alias("fare_seq"),
        "ride_id",
        *(f"ride.{name}" for name in ("event_time", "passenger_cnt", "driver_id")),
        *(f"fare.{name}" for name in ("payment_type", "tip", "total_fare")),
    )


def pairing_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched rides and fares of a stopped pairing job, using only its checkpointed state.

    ``data_dir`` is that job's checkpoint directory. It is not modified, so the job can still resume from it.
    """
    schema_template = _connect_starts_and_fares(
        *(empty_dataframe(spark, SCHEMAS[table]) for table in _TABLES)
    )
    return read_unpaired_rows(data_dir, schema_template, "ride_id", *_FEEDS).select(
        "ride_id",
        col(INPUT).alias("waiting_feed"),
        "seq",
        "arrived_at",
        coalesce("ride.driver_id", "fare.driver_id").alias("driver_id"),
        "fare.total_fare",
    )


class UnmatchedRideDetector(ConnectedLogic):
    """Reports a ride's first row as unmatched unless the other feed's first row arrives strictly before its deadline.

    ``arrived_at`` is not monotonic, so a match can still meet the deadline after the timer has fired. The report is
    then retracted. Reports and retractions alternate, and are numbered by ``revision``.
    """

    state_schema = (
        "ride_seq BIGINT, ride_at BIGINT, fare_seq BIGINT, fare_at BIGINT, revision INT"
    )
    output_schema = "waiting_feed STRING, waiting_seq BIGINT, expired_at TIMESTAMP, revision INT, is_deleted BOOLEAN"

    def __init__(self, timeout: str):
        self.timeout = duration_to_micros(timeout)

    def on_ride(self, row: Row, context: KeyContext) -> Iterator[tuple]:
        return self._arrive("ride", row, context)

    def on_fare(self, row: Row, context: KeyContext) -> Iterator[tuple]:
        return self._arrive("fare", row, context)

    def on_timer(self, time: int, context: KeyContext) -> Iterator[tuple]:
        yield self._revise(self._unmatched(context.state), context.state)

    def _arrive(self, feed: str, row: Row, context: KeyContext) -> Iterator[tuple]:
        state = context.state
        if state.get(f"{feed}_seq") is not None and state[f"{feed}_seq"] <= row.seq:
            return
        old_unmatched = self._unmatched(state) if state else None
        state.update(
            {
                f"{feed}_seq": row.seq,
                f"{feed}_at": row.arrived_at,
                "revision": state.get("revision", 0),
            }
        )
        if (new_unmatched := self._unmatched(state)) != old_unmatched:
            context.timers.clear()
            if state["revision"] % 2:
                yield self._revise(old_unmatched, state)
            if new_unmatched:
                context.timers.set(new_unmatched[-1])

    def _unmatched(self, state: dict) -> tuple[str, int, int] | None:
        """Return the feed, seq and deadline of the unmatched row, or None if its match arrived before the deadline."""
        ride_seq = state.get("ride_seq")
        fare_seq = state.get("fare_seq")
        if fare_seq is None or (ride_seq is not None and ride_seq <= fare_seq):
            feed = "ride"
            seq = ride_seq
            deadline = state["ride_at"] + self.timeout
            match_arrived_at = state.get("fare_at")
        else:
            feed = "fare"
            seq = fare_seq
            deadline = state["fare_at"] + self.timeout
            match_arrived_at = state.get("ride_at")
        return (
            None
            if match_arrived_at is not None and match_arrived_at < deadline
            else (feed, seq, deadline)
        )

    @staticmethod
    def _revise(report: tuple, state: dict) -> tuple:
        state["revision"] += 1
        return *report, state["revision"], state["revision"] % 2 == 0


def unmatched_ride_timeouts(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    timeout: str = "5 minutes",
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain a table of the rides whose START or fare was not matched within ``timeout``.

    Ride state is bucketed into at most ``buckets`` state store entries. Do not change that number when resuming.
    """
    job = StreamJob(spark, "unmatched_ride_timeouts", run)

    def deduplicate_batch(batch: MicroBatch) -> WatermarkedRows:
        watermark = latest_time(
            batch, "arrived_at", [col(INPUT) == feed for feed in _FEEDS]
        )
        # Resent rows don't affect the result, and dropping them leaves at most two rows per ride.
        return WatermarkedRows(
            first_per_key(batch.rows, [*_RIDE_KEY, INPUT], "seq"), watermark
        )

    feeds = _connect_starts_and_fares(
        *(job.read(data_dir, table) for table in _TABLES)
    ).drop(*_FEEDS)
    reports = run_keyed_logic(
        job,
        feeds,
        deduplicate_batch,
        _RIDE_KEY,
        "arrived_at",
        ["seq"],
        UnmatchedRideDetector(timeout),
        buckets,
    )
    return job.apply(reports, "timeouts", _RIDE_KEY, "revision").drop("revision")


def trip_table_merge(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Upsert one row per trip as its START, END and fare events arrive, in any order.

    Timestamps come from the first START and END to arrive. Payment columns come from the last fare, so a resent fare
    acts as a correction.
    """
    job = StreamJob(spark, "trip_table_merge", run)
    events = union_all(
        job.read(data_dir, "taxi_rides"), job.read(data_dir, "taxi_fares")
    )
    measures = {
        "start": first_row("seq", "event_time", where=col("is_start")),
        "end": first_row("seq", "event_time", where=~col("is_start")),
        "fare": last_row(
            "seq", "payment_type", "tip", "total_fare", where=col("is_start").isNull()
        ),
    }
    trips = aggregate(events, _RIDE_KEY, measures).select(
        "ride_id",
        col("start.event_time").alias("start_time"),
        col("end.event_time").alias("end_time"),
        "fare.payment_type",
        "fare.tip",
        "fare.total_fare",
        (isnotnull("start") & isnotnull("end") & isnotnull("fare")).alias(
            "is_complete"
        ),
    )
    return job.upsert(trips, "trips", _RIDE_KEY)


def _connect_starts_and_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    return connect(
        [*_RIDE_KEY, "seq", "arrived_at"], ride=rides.filter("is_start"), fare=fares
    )
