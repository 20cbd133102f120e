"""Helpers for building small DataFrames in operator tests."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EVENT_SCHEMA = "seq BIGINT, key STRING, time TIMESTAMP, value BIGINT"


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, with timestamps given in epoch microseconds."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def events(
    spark: SparkSession,
    times: Iterable,
    values: Iterable | None = None,
    keys: Iterable | None = None,
) -> DataFrame:
    """Create events in the given arrival order, with times in seconds. Keys default to ``k`` and values to 1."""
    micros = [None if time is None else round(time * 1_000_000) for time in times]
    columns = (
        range(len(micros)),
        keys or ["k"] * len(micros),
        micros,
        values or [1] * len(micros),
    )
    return table(spark, EVENT_SCHEMA, zip(*columns, strict=True))


def select_in_seconds(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), converting timestamps to epoch seconds."""
    selected_df = df.select(*columns or df.columns)
    selected_df = selected_df.toDF(*(f"c{i}" for i in range(len(selected_df.columns))))
    return selected_df.select(
        *(
            unix_micros(name) / 1e6 if dtype == "timestamp" else name
            for name, dtype in selected_df.dtypes
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
