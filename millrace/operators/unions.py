"""Unions of multiple inputs into one DataFrame. All functions also work on streams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

INPUT = "input"


def union_all(*inputs: DataFrame | None) -> DataFrame:
    """Union the inputs by column name, keeping duplicates and filling missing columns with null.

    ``None`` inputs, such as the state of a job that has just started, are skipped.
    """
    dfs = [df for df in inputs if df is not None]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def connect(shared_columns: Sequence[str], **inputs: DataFrame) -> DataFrame:
    """Build a tagged union of inputs with different schemas, so one aggregation or stateful operator can process them.

    The result has the ``shared_columns``, an ``input`` column naming the row's source, and one struct per input that
    holds the original row and is null for rows from other inputs.
    """
    return union_all(
        *(
            df.select(*shared_columns, lit(name).alias(INPUT), struct("*").alias(name))
            for name, df in inputs.items()
        )
    )


def select_input(connected: DataFrame, name: str) -> DataFrame:
    """Extract one input's rows from the result of ``connect``, restoring their original schema."""
    return connected.filter(col(INPUT) == name).select(f"{name}.*")
