"""Weighted source mixing using Sainte-Laguë apportionment, implemented in pure Spark SQL.

The token budget is divided into fixed-size blocks, which are apportioned first across sources and then across each
source's shards, so every shard gets an integer quota and the quotas sum exactly to the total. Each shard sorts its
documents by a seeded hash and reads its quota of blocks from a seeded starting block, wrapping around when a source
is repeated. No task sorts more than one shard's documents, regardless of source size. Only the source table, which
has one row per source, is ranked in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.columns import left_join_as_struct, unique_column_name, flatten_struct
from millrace.operators.skew import broadcast_if_small, join_on_group
from millrace.session import materialize

MAX_BLOCK_TOKENS = 2048
DOCUMENTS_PER_SHARD = 4096

# The block size is reduced until the smallest target spans this many blocks, which bounds each source's rounding error.
_MIN_BLOCKS_PER_SOURCE = 1024


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    max_block_tokens: int = MAX_BLOCK_TOKENS,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``copies`` to every row, overwriting columns with those names.

    ``weights`` has two columns: source and weight. A budget of ``budget_share`` times the total token count is split
    by weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    ``taken`` is the number of a document's tokens in the selected blocks, including repeats. It is a multiple of the
    document size for all but two documents per shard, and ``copies`` rounds it to whole documents.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and duplicate
    weight entries are summed. Rows with a null or negative size count as size 0 and are never sampled. Duplicate rows
    and rows with a null id are separate documents. Ties go to the smaller source or shard key. Empty input gives an
    empty result.
    """
    source = col(source_column)
    size = greatest(col(size_column).cast("long"), lit(0))
    shard_counts = docs.groupBy(source.alias("key")).agg(
        ceil(count("*") / shard_documents).alias("n_shards")
    )
    df, shard_column = left_join_as_struct(
        docs, source, broadcast_if_small(materialize(shard_counts))
    )
    shard = pmod(xxhash64(id_column, lit(seed)), col(shard_column)["n_shards"])
    df = df.withColumn(
        shard_column, struct(source.alias("source"), shard.alias("shard"))
    )

    shards = materialize(
        df.groupBy(shard_column)
        .agg(F.sum(size).alias("shard_size"))
        .select(f"{shard_column}.*", "shard_size")
    )
    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    targets = compute_source_targets(sources, weights, budget_share, max_epochs)
    quotas = _compute_shard_quotas(shards, targets, max_block_tokens)
    block_size = col("block_tokens")
    shard_size = col("shard_size")
    first_block = pmod(
        xxhash64("source", "shard", lit(seed)),
        greatest(floor(shard_size / block_size), lit(1)),
    )
    token_ranges = quotas.select(
        struct("source", "shard").alias("key"),
        "source_size",
        "target",
        greatest(shard_size, lit(1)).alias("lap"),
        (first_block * block_size).alias("start"),
        (
            first_block * block_size
            + least(col("seats") * block_size, shard_size * max_epochs)
        ).alias("end"),
    )
    df, range_column = left_join_as_struct(
        df, col(shard_column), broadcast_if_small(materialize(token_ranges))
    )

    token_range = col(range_column)
    shard_window = Window.partitionBy(shard_column).orderBy(
        xxhash64(lit(seed), id_column), id_column, size
    )
    offset = (
        F.sum(size).over(
            shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )

    def count_tokens_before(position: Column) -> Column:
        partial_epoch_tokens = least(
            greatest(position % token_range["lap"] - offset, lit(0)), size
        )
        return (
            call_function("div", position, token_range["lap"]) * size
            + partial_epoch_tokens
        )

    sampled_tokens = count_tokens_before(token_range["end"]) - count_tokens_before(
        token_range["start"]
    )
    copies = F.round(sampled_tokens / greatest(size, lit(1))).cast("int")
    output_struct = struct(
        f"{range_column}.source_size",
        f"{range_column}.target",
        sampled_tokens.alias("taken"),
        copies.alias("copies"),
    )
    return flatten_struct(
        df.withColumn(range_column, output_struct).drop(shard_column), range_column
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` token count to each row of ``source`` and ``source_size``, using water-filling.

    Redistributing the excess until no source exceeds its cap converges to a single level of tokens per unit of weight.
    With sources sorted by the level at which they saturate, this is the maximum level required by any suffix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative, and a source must be allowed one epoch"
        )
    weights = (
        weights.toDF("source", "weight")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    saturation_window = _global_window().orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    budget = F.sum("source_size").over(_global_window()) * float(budget_share)
    allocated = (
        F.sum(cap).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    remaining_weight = (
        F.sum(weight).over(_global_window())
        - F.sum(weight).over(saturation_window)
        + weight
    )
    level = when(weight > 0, try_divide(budget - allocated, remaining_weight))
    levels = join_on_group(sources, weights, ["source"], "left").withColumn(
        "level", level
    )
    target = least(
        cap, weight * coalesce(F.max("level").over(_global_window()), lit(0.0))
    )
    return levels.select("source", "source_size", target.alias("target"))


def apportion(
    df: DataFrame,
    group_columns: Sequence[str],
    key_column: str,
    weight_column: str,
    total_column: str,
) -> DataFrame:
    """Add ``seats``, each row's integer share of ``total_column`` under the highest averages method.

    Each group in ``group_columns`` is apportioned independently, with seats going to the highest quotients
    ``weight / (2 * seat + 1)``. Ties go to the smaller ``key_column``, and a group with zero total weight gets no seats.
    A row's seat count is its weight over a common divisor, rounded, so in a group of ``n`` rows it lies between the
    row's proportional shares of ``total - n / 2`` and ``total + n / 2``. Only quotients in that range are ranked,
    which is a few per row regardless of the number of seats.
    """
    group_window = (
        Window.partitionBy(*group_columns) if group_columns else _global_window()
    )
    share = coalesce(
        try_divide(weight_column, F.sum(weight_column).over(group_window)), lit(0.0)
    )
    slack = count("*").over(group_window) / 2
    bounds = df.select(
        struct("*").alias("party"),
        floor(share * greatest(col(total_column) - slack, lit(0))).alias("sure"),
        ceil(share * (col(total_column) + slack)).alias("most"),
    )
    candidates = bounds.select(
        "party", "sure", explode(sequence("sure", "most")).alias("seat")
    )
    group_window = (
        Window.partitionBy(*(f"party.{column}" for column in group_columns))
        if group_columns
        else _global_window()
    )
    quotient = col("party")[weight_column] / (2 * col("seat") + 1)
    rank = row_number().over(
        group_window.orderBy(
            quotient.desc(), col("party")[key_column].asc_nulls_last(), "seat"
        )
    )
    guaranteed_seats = F.sum(when(col("seat") == col("sure"), col("sure"))).over(
        group_window
    )
    ranked = candidates.withColumn(
        "wins", (rank <= col("party")[total_column] - guaranteed_seats) & (quotient > 0)
    )
    return (
        ranked.groupBy("party")
        .agg((F.min("sure") + count_if("wins")).alias("seats"))
        .select("party.*", "seats")
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = (
        row_number().over(_global_window().orderBy(col("source").asc_nulls_last())) - 1
    )
    sources = docs.select(col(source_column).alias("source")).distinct()
    return sources.withColumn(
        "weight",
        lit([float(weight) for weight in weight_cycle])[
            source_index % len(weight_cycle)
        ],
    )


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given by ``copies_column``."""
    temp_column = unique_column_name(df, "copy")
    return df.withColumn(
        temp_column, explode(array_repeat(lit(0), col(copies_column)))
    ).drop(temp_column)


def _compute_shard_quotas(
    shards: DataFrame, targets: DataFrame, max_block_tokens: int
) -> DataFrame:
    """Return each shard with its source's totals, the block size (``block_tokens``) and its block quota (``seats``)."""
    min_target = F.min(when(col("target") > 0, col("target"))).over(_global_window())
    block_size = least(
        greatest(floor(min_target / _MIN_BLOCKS_PER_SOURCE), lit(1)),
        lit(max_block_tokens),
    )
    n_blocks = F.round(F.sum("target").over(_global_window()) / block_size).cast("long")
    with_blocks = targets.withColumns(
        {"block_tokens": block_size, "n_blocks": n_blocks}
    )
    source_quotas = apportion(with_blocks, [], "source", "target", "n_blocks")
    source_quotas = source_quotas.select(
        "source",
        "source_size",
        "target",
        "block_tokens",
        col("seats").alias("n_blocks"),
    )
    return apportion(
        join_on_group(shards, source_quotas, ["source"]),
        ["source"],
        "shard",
        "shard_size",
        "n_blocks",
    )


def _global_window() -> WindowSpec:
    return Window.partitionBy(lit(0))
