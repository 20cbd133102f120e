"""Helpers for operators that pass through arbitrary input columns without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Expand a struct column into top-level columns, overwriting existing columns with the same names."""
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting existing columns with the same names."""
    struct_name = unique_column_name(df, "fields")
    return flatten_struct(df.withColumn(struct_name, struct), struct_name)


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df``, which must be unique on its ``key`` column, as a single struct column.

    Returns the joined DataFrame and the struct column's name, which never collides with a column in ``df``.
    """
    key_name = unique_column_name(df, "key")
    struct_name = unique_column_name(df, "facts")
    packed_df = lookup_df.select(
        col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(struct_name),
    )
    return (
        df.join(packed_df, join_key.eqNullSafe(col(key_name)), "left").drop(key_name),
        struct_name,
    )
