"""Order statistics per group: top-k rows and the exact median."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, row_number

from millrace.operators.measures import row_count
from millrace.operators.rolling import running
from millrace.operators.skew import join_on_group

RANK = "rank_no"


def top_k(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, ranked from 1 in ``rank_no``.

    Spark pushes this limit down to each input partition, so large groups are pruned before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(RANK, rank).filter(col(RANK) <= k)


def descending_order(value: str, tie_breaker: str) -> list[Column]:
    """Return a sort order of ``value`` descending, then ``tie_breaker`` ascending, with nulls last."""
    return [desc(value), asc_nulls_last(tie_breaker)]


def exact_median(
    df: DataFrame, group: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Compute each group's exact ``median`` and its number of values, ``value_cnt``. Nulls are ignored.

    The built-in ``median`` collects a group's distinct values in one task's memory. This instead ranks the values
    block by block and keeps the middle one or two.
    """
    values_df = df.filter(col(value).isNotNull()).select(*group, value, row_id)
    counts_df = values_df.groupBy(*group).agg(count("*").alias("value_cnt"))
    ranked_df = running(values_df, group, [value, row_id], {RANK: row_count()})
    middle_df = join_on_group(ranked_df, counts_df, group).filter(
        F.abs(2 * col(RANK) - col("value_cnt") - 1) <= 1
    )
    return middle_df.groupBy(*group, "value_cnt").agg(avg(value).alias("median"))
