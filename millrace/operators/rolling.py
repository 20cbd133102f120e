"""Order-dependent aggregates per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from millrace.operators.blocks import BlockPartitioner
from millrace.operators.measures import Measures


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    start: DataFrame | None = None,
    exclusive: bool = False,
) -> DataFrame:
    """Add the running value of each measure per key, up to and including the current row.

    A key may have any number of rows. Without keys, the measures run over the whole table. ``df`` is read several
    times, so materialize it first if it is expensive to compute.

    Args:
        order: Columns that uniquely order the rows of a key; ascending, nulls first.
        start: Initial measure values per key, aggregated over rows that precede all of ``df``.
        exclusive: Exclude the current row. With ``last_row``, this returns the previous row.
    """
    return BlockPartitioner.sample(df, keys, order).running(
        df, measures, start=start, exclusive=exclusive
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row for each key. Rows are deduplicated before the shuffle, so hot keys cause no skew."""
    value_columns = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), order).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")
