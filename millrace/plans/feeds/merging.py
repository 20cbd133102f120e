"""Union multiple streams into one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from millrace.functions.numbers import to_cents_or_null, is_finite
from millrace.functions.text import words
from millrace.operators.unions import union_all
from millrace.streaming.job import RUN_ONCE, Run, StreamJob


def union_streams(spark: SparkSession, data_dir: str, run: Run = RUN_ONCE) -> DataFrame:
    """Union the stream of card fares with two copies of the stream of tolled fares, without deduplicating."""
    job = StreamJob(spark, "union_streams", run)
    fares = job.read(data_dir, "taxi_fares").select(
        "seq", "ride_id", "payment_type", "tolls"
    )
    card_fares = fares.filter(col("payment_type") == "CARD")
    tolled_fares = fares.filter(is_finite("tolls") & (col("tolls") > 0))
    return job.append(union_all(card_fares, tolled_fares, tolled_fares), "fares")


def co_map_payments(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Map the fare and card transaction streams to a common payment schema and union them."""
    job = StreamJob(spark, "co_map_payments", run)

    def read_payments(
        feed: str, table: str, party_col: str, time_col: str, amount_col: str
    ) -> DataFrame:
        return job.read(data_dir, table).select(
            lit(feed).alias("feed"),
            "seq",
            col(party_col).alias("party_id"),
            col(time_col).alias("paid_at"),
            to_cents_or_null(amount_col).alias("amount_cents"),
        )

    fares = read_payments(
        "fare",
        "taxi_fares",
        party_col="driver_id",
        time_col="start_time",
        amount_col="total_fare",
    )
    transactions = read_payments(
        "card",
        "card_transactions",
        party_col="account_id",
        time_col="event_time",
        amount_col="amount",
    )
    return job.append(union_all(fares, transactions), "payments")


def co_flat_map_tokens(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Union ride ids from the fare stream and words from the message stream into one stream of tokens."""
    job = StreamJob(spark, "co_flat_map_tokens", run)

    def read_tokens(feed: str, table: str, token_array: Column) -> DataFrame:
        exploded = posexplode(token_array).alias("token_pos", "token")
        return job.read(data_dir, table).select(
            lit(feed).alias("feed"), "seq", exploded
        )

    ride_id_tokens = read_tokens(
        "fare", "taxi_fares", array(col("ride_id").cast("string"))
    )
    return job.append(
        union_all(ride_id_tokens, read_tokens("text", "text_lines", words("line"))),
        "tokens",
    )
