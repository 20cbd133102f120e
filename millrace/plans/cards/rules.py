"""Match card transactions against versioned amount-based alert rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from millrace.functions.numbers import is_finite, nan_as_null
from millrace.operators.measures import (
    aggregate,
    max_measure,
    min_measure,
    merge_partials,
    row_count,
)
from millrace.operators.rules import join_active_rules, build_validity_periods
from millrace.sources.tables import read_table
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch


def match_rules(transactions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per transaction and matching enabled rule, using the revision in effect at arrival time.

    A rule's amount range includes the minimum and excludes the maximum. A missing bound is treated as unbounded.
    """
    amount = col("amount")
    meets_minimum = coalesce(amount >= nan_as_null("min_amount"), lit(True))
    is_below_maximum = coalesce(amount < nan_as_null("max_amount"), lit(True))
    enabled_rules = build_validity_periods(revisions, "rule_id", "revision_id").filter(
        "is_enabled"
    )
    hits = join_active_rules(
        transactions.filter(is_finite(amount)),
        enabled_rules,
        "arrived_at",
        meets_minimum & is_below_maximum,
    )
    return hits.select("seq", "rule_id", "revision_id", "account_id", "amount")


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored transactions against the rule revisions in effect when each transaction arrived."""
    return match_rules(
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "alert_rules"),
    )


def keyed_rule_hits(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Maintain hit counts per account and rule. Rules are reloaded in every micro-batch to pick up changes."""
    job = StreamJob(spark, "keyed_rule_hits", run)
    keys = ["account_id", "rule_id"]
    measures = {
        "hit_cnt": row_count(),
        "first_seq": min_measure("seq"),
        "last_seq": max_measure("seq"),
    }

    def aggregate_batch_hits(batch: MicroBatch) -> DataFrame:
        return aggregate(
            match_rules(batch.rows, read_table(spark, data_dir, "alert_rules")),
            keys,
            measures,
        )

    partials = job.relay(
        job.read(data_dir, "card_transactions").drop("event_time"), aggregate_batch_hits
    )
    return job.upsert(merge_partials(partials, keys, measures), "hit_counts", keys)
