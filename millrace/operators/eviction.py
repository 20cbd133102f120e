"""Eviction policies that select which rows of a window are aggregated. ``group_columns`` identify a window."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, max_by

from millrace.functions.times import subtract_duration
from millrace.operators.ranking import RANK, top_k
from millrace.operators.skew import join_on_group

IS_KEPT = "is_kept"


def keep_last_n(
    df: DataFrame, group_columns: Sequence[str], order_column: str, n: int
) -> DataFrame:
    """Keep the last ``n`` rows of each window and add ``evicted_cnt``. Evicted rows are never shuffled."""
    evicted_counts = df.groupBy(*group_columns).agg(
        greatest(count("*") - n, lit(0)).alias("evicted_cnt")
    )
    return join_on_group(
        top_k(df, group_columns, [desc(order_column)], n).drop(RANK),
        evicted_counts,
        group_columns,
    )


def flag_within_delta(
    df: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    value_column: str,
    threshold: float,
    delta: Callable[[Column, Column], Column] = lambda value, last: F.abs(value - last),
) -> DataFrame:
    """Add the window's ``last_value``, and set ``is_kept`` where ``delta(value, last_value) < threshold``."""
    last_values = df.groupBy(*group_columns).agg(
        max_by(value_column, order_column).alias("last_value")
    )
    return join_on_group(df, last_values, group_columns).withColumn(
        IS_KEPT, delta(col(value_column), col("last_value")) < threshold
    )


def flag_recent(
    df: DataFrame, group_columns: Sequence[str], time_column: str, max_age: str
) -> DataFrame:
    """Add the window's ``latest_time``, and set ``is_kept`` for rows less than ``max_age`` older than it."""
    latest_times = df.groupBy(*group_columns).agg(
        F.max(time_column).alias("latest_time")
    )
    is_recent = coalesce(
        col(time_column) > subtract_duration("latest_time", max_age), lit(False)
    )
    return join_on_group(df, latest_times, group_columns).withColumn(IS_KEPT, is_recent)
