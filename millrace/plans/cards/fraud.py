"""Card-testing fraud detection: a small test charge close in time to a large charge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.numbers import nan_as_null
from millrace.functions.times import plus
from millrace.operators.joins import as_of_join, interval_join
from millrace.operators.measures import Measures, last_row
from millrace.operators.rolling import running
from millrace.plans.cards.customers import ACCOUNT_KEY, PROFILE_COLUMNS
from millrace.session import materialize
from millrace.sources.tables import read_table
from millrace.streaming.arrival import repartition_for_reuse
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_running_measures, track_previous_rows

# Charges below the small threshold are possible card tests; those above the large threshold can trigger an alert.
SMALL_AMOUNT_THRESHOLD = 1.00
LARGE_AMOUNT_THRESHOLD = 500.00


def fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    small_below: float = SMALL_AMOUNT_THRESHOLD,
    large_above: float = LARGE_AMOUNT_THRESHOLD,
    within: str = "1 minute",
) -> DataFrame:
    """Alert when an account's next charge after a small one is large and arrives less than ``within`` later."""
    job = StreamJob(spark, "fraud_alerts", run)
    alerts_table = job.append_table("alerts")

    def process_batch(batch: MicroBatch) -> None:
        with_previous = update_running_measures(
            batch,
            ACCOUNT_KEY,
            ["seq"],
            _previous_charge_measures("seq", "arrived_at"),
            exclusive=True,
        )
        suspicious = _filter_suspicious_charges(
            with_previous, "arrived_at", small_below, large_above, within
        )
        alerts_table.write(
            suspicious.select("seq", "account_id", "amount", "small_seq"), batch.id
        )

    charges = job.read(data_dir, "card_transactions").filter(
        col("account_id").isNotNull()
    )
    charges = repartition_for_reuse(charges.drop("event_time"))
    job.each_batch(
        charges, process_batch, state=track_previous_rows(charges, ACCOUNT_KEY, ["seq"])
    )
    return alerts_table.read()


def fraud_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    small_below: float = SMALL_AMOUNT_THRESHOLD,
    large_above: float = LARGE_AMOUNT_THRESHOLD,
    within: str = "1 minute",
) -> DataFrame:
    """Deduplicate stored charges, apply the fraud rule in event-time order, and add customer details to the alerts."""
    charges = read_table(spark, data_dir, "card_transactions").dropna(
        subset=["account_id", "event_time"]
    )
    deduplicated = materialize(
        charges.groupBy("account_id", "event_time", "amount").agg(
            F.min("seq").alias("seq")
        )
    )
    order = ["event_time", "seq"]
    with_previous = running(
        deduplicated,
        ACCOUNT_KEY,
        order,
        _previous_charge_measures(*order),
        exclusive=True,
    )
    alerts = materialize(
        _filter_suspicious_charges(
            with_previous, "event_time", small_below, large_above, within
        )
    )

    profiles = read_table(spark, data_dir, "account_profiles").select(*PROFILE_COLUMNS)
    enriched = as_of_join(alerts, profiles, ACCOUNT_KEY, "event_time", "seq")
    return enriched.select(
        "seq",
        "account_id",
        "event_time",
        "amount",
        "small_seq",
        "version.full_name",
        "version.tier",
    )


def join_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    small_below: float = SMALL_AMOUNT_THRESHOLD,
    large_above: float = LARGE_AMOUNT_THRESHOLD,
    earliest: str = "-2 minutes",
    latest: str = "1 minute",
) -> DataFrame:
    """Join each large charge to its account's small charges with event times ``earliest`` to ``latest`` after it."""
    charges = read_table(spark, data_dir, "card_transactions")
    amount = nan_as_null("amount")
    large_charges = charges.filter(amount > large_above).select(
        "seq", "account_id", "event_time"
    )
    small_charges = charges.filter(amount < small_below).select(
        "seq", "account_id", "event_time"
    )
    pairs = interval_join(
        large_charges, small_charges, ACCOUNT_KEY, "event_time", earliest, latest
    )
    return pairs.select(
        col("left.seq").alias("large_seq"),
        col("right.seq").alias("small_seq"),
        "account_id",
        "result_time",
    )


def _previous_charge_measures(*order: str) -> Measures:
    return {"previous": last_row(*order, "amount")}


def _filter_suspicious_charges(
    charges: DataFrame, time: str, small_below: float, large_above: float, within: str
) -> DataFrame:
    """Return large charges that closely follow a small ``previous`` charge, adding its ``seq`` as ``small_seq``."""
    previous = col("previous")
    is_small_then_large = (nan_as_null(previous["amount"]) < small_below) & (
        nan_as_null("amount") > large_above
    )
    suspicious = charges.filter(
        is_small_then_large & (col(time) < plus(previous[time], within))
    )
    return suspicious.withColumn("small_seq", previous["seq"]).drop("previous")
