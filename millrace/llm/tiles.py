"""Pairwise comparison within groups, in tiles of bounded size and without materialising the pairs."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millrace.session import get_shuffle_partitions


def compare_in_tiles(
    members: DataFrame,
    group_columns: Sequence[str],
    compare: Callable[[pa.Table, bool], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each pair of rows in a group exactly once, skipping pairs in which neither row has ``is_host`` set.

    ``members`` must have the columns ``id``, ``is_host``, ``host_blocks`` and ``guest_blocks``. The last two are the
    numbers of blocks into which the group's host and non-host (guest) rows are hash-partitioned. A tile is one host
    block, paired with itself or with a later block. ``compare`` receives the tile's rows sorted by id, with ``is_left``
    set for the first block, and a flag indicating whether the tile is diagonal (a block paired with itself).
    """
    host_blocks = col("host_blocks")
    block = col("block")
    id_hash = xxhash64("id")
    guest_block = host_blocks + pmod(id_hash, greatest("guest_blocks", lit(1)))
    max_partner_block = (
        host_blocks + when(col("is_host"), col("guest_blocks")).otherwise(0) - 1
    )
    tiles = (
        members.filter(host_blocks > 0)
        .withColumn(
            "block",
            when(col("is_host"), pmod(id_hash, host_blocks)).otherwise(guest_block),
        )
        .withColumn("partner", explode(sequence(lit(0), max_partner_block)))
        .withColumns(
            {
                "left_block": least(block, "partner"),
                "right_block": greatest(block, "partner"),
            }
        )
        .withColumn("is_left", block == col("left_block"))
        .drop("is_host", "host_blocks", "guest_blocks", "block", "partner")
    )

    def compare_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return compare(rows.sort_by("id").combine_chunks(), key[-2] == key[-1])

    tile_keys = [*group_columns, "left_block", "right_block"]
    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(compare_tile, schema)
