"""Point-in-time enrichment of card transactions with customer profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.joins import as_of_join
from millrace.sources.tables import read_table
from millrace.streaming.as_of import NUM_BUCKETS, NUM_STRIPES, stream_as_of_join
from millrace.streaming.job import RUN_ONCE, Run, StreamJob

ACCOUNT_KEY = ["account_id"]
CHARGE_COLUMNS = ["seq", "account_id", "event_time", "amount"]
PROFILE_COLUMNS = ["seq", "account_id", "event_time", "full_name", "tier"]


def join_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored charge with its account's name and tier as of the charge's event time."""
    charges = read_table(spark, data_dir, "card_transactions").select(*CHARGE_COLUMNS)
    profiles = read_table(spark, data_dir, "account_profiles").select(*PROFILE_COLUMNS)
    return _flatten_profile(
        as_of_join(charges, profiles, ACCOUNT_KEY, "event_time", "seq")
    )


def enrich_transaction_stream(
    spark: SparkSession,
    data_dir: str,
    run: Run = RUN_ONCE,
    *,
    stripes: int = NUM_STRIPES,
    buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Upsert streamed charges with their customer's name and tier, correcting them when a profile arrives late.

    A hot account is salted across up to ``stripes`` tasks, and account state is grouped into ``buckets`` buckets.
    Neither value may change when resuming from a checkpoint.
    """
    job = StreamJob(spark, "enrich_transaction_stream", run)
    charges = job.read(data_dir, "card_transactions").select(*CHARGE_COLUMNS)
    profiles = job.read(data_dir, "account_profiles").select(*PROFILE_COLUMNS)
    enriched = stream_as_of_join(
        charges, profiles, ACCOUNT_KEY, "event_time", "seq", stripes, buckets
    )
    return _flatten_profile(job.upsert(enriched, "transactions", ["seq"]))


def _flatten_profile(enriched: DataFrame) -> DataFrame:
    profile_columns = [
        col("version.seq").alias("profile_seq"),
        "version.full_name",
        "version.tier",
    ]
    return enriched.select("seq", "account_id", "amount", *profile_columns)
