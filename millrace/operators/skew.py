"""Broadcast and salted join strategies for small tables and skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from millrace.operators.unions import union_all
from millrace.session import materialize, get_shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
TILE_ROWS = 512

_SAMPLES_PER_STRIPE = 16

# The stripes (salt buckets) of a streaming join are part of its checkpointed state, so their number is fixed.
_STREAM_STRIPES = 16
_HOT_KEY_ROWS = 64


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within ``max_bytes``; otherwise return it unchanged."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def join_on_group(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per group, using null-safe equality on the keys.

    This replaces an aggregate over ``Window.partitionBy(keys)``: adaptive query execution (AQE) can split a skewed
    partition across tasks for a join, but not for a window.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run an inner equi-join, salting skewed keys to spread their matches over many tasks.

    AQE detects skew by input size, so it misses a key with moderate input but very many matches. Here, each side of a
    skewed key is salted into stripes of about ``tile_rows`` rows, and each pair of left and right stripes (a tile) is
    joined independently. Also works on streams, ideally with a window or time bucket last in ``on``.
    """
    on = list(on)
    if left.isStreaming or right.isStreaming:
        return _tiled_stream_join(left, right, on)
    skewed_groups = _find_skewed_groups(left, right, on, tile_rows)
    if skewed_groups.isEmpty():
        return left.join(right, on)

    skewed_groups = broadcast_if_small(materialize(skewed_groups))
    salted_keys = [*on, "_left_stripe", "_right_stripe"]

    def stripe_count(side: str) -> Column:
        return coalesce(f"_{side}_stripes", lit(1))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_stripe = pmod(xxhash64(*df.columns), stripe_count(side)).alias(
            f"_{side}_stripe"
        )
        other_stripes = explode(sequence(lit(0), stripe_count(other_side) - 1)).alias(
            f"_{other_side}_stripe"
        )
        salted = df.join(skewed_groups, on, "left").select(
            *df.columns, own_stripe, other_stripes
        )
        # An explicit partition count stops AQE from coalescing these small but expensive partitions.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), salted_keys)
        .drop("_left_stripe", "_right_stripe")
    )


def _find_skewed_groups(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return the join keys that need more than one tile, with their stripe count for each side.

    The stripe count doesn't affect the join result, so sizes are estimated from a sample to avoid shuffling every key.
    """
    sample_fraction = min(_SAMPLES_PER_STRIPE / tile_rows, 1.0)
    tagged_keys = union_all(
        left.select(*on, lit(1).alias("_left")),
        right.select(*on, lit(1).alias("_right")),
    )
    stripe_counts = (
        greatest(ceil(count(side) / (sample_fraction * tile_rows)), lit(1)).alias(
            f"{side}_stripes"
        )
        for side in ("_left", "_right")
    )
    group_sizes = (
        tagged_keys.dropna(subset=list(on))
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(*on)
        .agg(*stripe_counts)
    )
    return group_sizes.filter(col("_left_stripes") * col("_right_stripes") > 1)


def _tiled_stream_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a salted stream-stream join.

    Streams can't be sampled up front, so a row is hot if many rows in its Arrow batch share its key, and cold if not.
    Hot rows join each other in a grid of tiles. One extra tile joins cold left rows to all right rows, and another
    joins hot left rows to cold right rows. Each matching pair is thus joined exactly once, however it was classified.
    """
    cold_left_tile = lit(-1)
    cold_right_tile = lit(-2)
    stripes = sequence(lit(0), lit(_STREAM_STRIPES - 1))

    def add_salt(
        df: DataFrame,
        strides: tuple[int, int],
        extra_hot_tile: Column,
        cold_tiles: Column,
    ) -> DataFrame:
        own_stripe = pmod(F.hash(*df.columns), lit(_STREAM_STRIPES))
        grid_tiles = transform(
            stripes,
            lambda other_stripe: own_stripe * strides[0] + other_stripe * strides[1],
        )
        hashed = df.withColumn("_company", xxhash64(*on))
        counted = hashed.mapInArrow(_count_equal_hashes, hashed.schema)
        tiles = when(
            col("_company") > _HOT_KEY_ROWS, array_append(grid_tiles, extra_hot_tile)
        ).otherwise(cold_tiles)
        salted = counted.select(*df.columns, explode(tiles).alias("_tile"))
        # Spark compares state schemas by type only. SMALLINT makes it reject a checkpoint with an INT tile last.
        return salted.withColumn("_tile", col("_tile").cast("smallint"))

    left = add_salt(left, (_STREAM_STRIPES, 1), cold_right_tile, array(cold_left_tile))
    right = add_salt(
        right,
        (1, _STREAM_STRIPES),
        cold_left_tile,
        array(cold_left_tile, cold_right_tile),
    )
    # The state store is sorted by join key. Putting tile and time first co-locates rows that arrive together.
    join_keys = ["_tile", *reversed(on)]
    value_columns = (
        df[name] for df in (left, right) for name in df.columns if name not in join_keys
    )
    return left.join(right, join_keys).select(*on, *value_columns)


def _count_equal_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the hash in the last column with its number of occurrences in the batch."""
    for batch in batches:
        _, inverse, counts = np.unique(
            batch.columns[-1].to_numpy(), return_inverse=True, return_counts=True
        )
        yield pa.record_batch(
            [*batch.columns[:-1], pa.array(counts[inverse])], schema=batch.schema
        )
