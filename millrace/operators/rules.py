"""Point-in-time joins between events and the rule revisions in effect at their event time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
)

from millrace.functions.numbers import floor_div
from millrace.operators.skew import broadcast_if_small

VALID_FROM = "valid_from"
VALID_UNTIL = "valid_until"


def build_validity_periods(
    revisions: DataFrame, rule_id: str, revision_id: str
) -> DataFrame:
    """Add ``valid_until``, the time the rule's next revision takes effect, or null for the latest revision.

    Ties on ``valid_from`` go to the highest ``revision_id``, and the other revisions get an empty period.
    """
    rule_window = Window.partitionBy(rule_id).orderBy(VALID_FROM, revision_id)
    return revisions.withColumn(VALID_UNTIL, lead(VALID_FROM).over(rule_window))


def join_active_rules(
    events: DataFrame, periods: DataFrame, time: str, condition: Column
) -> DataFrame:
    """Join each event to the validity periods that contain its event time and satisfy ``condition``.

    The rule history is split into time buckets as long as the average period, and each period is replicated to the
    buckets it overlaps, which at most triples the table. This turns the range join into a hash join, so an event is
    only compared with the revisions in its bucket, however long the history grows.
    """
    last_change = lit(periods.agg(F.max(unix_micros(VALID_FROM))).first()[0] or 0)

    def clamp_to_last_change(column: str) -> Column:
        return least(unix_micros(column), last_change)

    mean_length = (
        periods.agg(
            avg(clamp_to_last_change(VALID_UNTIL) - clamp_to_last_change(VALID_FROM))
        ).first()[0]
        or 0
    )

    def time_bucket(column: str) -> Column:
        return floor_div(clamp_to_last_change(column), int(mean_length) + 1)

    bucketed_periods = periods.withColumn(
        "_era", explode(sequence(time_bucket(VALID_FROM), time_bucket(VALID_UNTIL)))
    )
    is_active = (col(VALID_FROM) <= col(time)) & (
        col(VALID_UNTIL).isNull() | (col(time) < col(VALID_UNTIL))
    )
    candidates = events.withColumn("_era", time_bucket(time)).join(
        broadcast_if_small(bucketed_periods), "_era"
    )
    return candidates.filter(is_active & condition).drop("_era")
