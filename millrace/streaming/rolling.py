"""Order-dependent aggregates computed incrementally across micro-batches.

Each aggregate has two parts. A stateful operator receives only a summary of each key's rows and maintains the per-key
state; its output is passed to ``StreamJob.each_batch`` as ``state``. The batch function then processes the rows
starting from that state, splitting hot keys into blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, current_timestamp, lit, raise_error, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.operators.firing import ROW_CNT
from millrace.operators.folds import rolling_fold
from millrace.operators.measures import (
    Measures,
    aggregate,
    first_row,
    min_measure,
    merge_partials,
)
from millrace.operators.rolling import running
from millrace.operators.unions import union_all
from millrace.streaming.arrival import validate_arrival_order
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.packing import serialize_columns, deserialize_columns


def update_running_totals(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_measures: Measures,
    first_measures: Measures | None = None,
) -> DataFrame:
    """Compute ``running`` sums across batches, where ``batch.state`` is the plain ``aggregate`` of the same measures.

    Spark's totals already include the current batch, so the contribution of ``df`` is subtracted to get the starting
    values. ``first_measures`` are ``first_row`` measures ordered by ``order_by``, which later rows never change.
    """
    measures = {**sum_measures, **(first_measures or {})}
    negated_values = df.select(
        *keys, *((-measure.value).alias(name) for name, measure in sum_measures.items())
    )
    return running(
        df,
        keys,
        order_by,
        measures,
        start=merge_partials(union_all(batch.state, negated_values), keys, measures),
    )


def update_running_measures(
    batch: MicroBatch,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    *,
    exclusive: bool = False,
) -> DataFrame:
    """Compute ``running`` measures across batches. They may only need the history kept by ``track_previous_rows``."""
    rows = validate_arrival_order(batch)
    return running(
        rows,
        keys,
        order_by,
        measures,
        start=aggregate(batch.state, keys, measures),
        exclusive=exclusive,
    )


def track_previous_rows(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """For each key in a micro-batch, emit the last ``n`` rows from earlier batches, ordered by integer ``order_by``.

    ``row_cnt`` is the row's 1-based position among all of the key's earlier rows.
    """

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        row_cnt, sort_keys, rows = state.get if state.exists else (0, [], [])
        if rows:
            yield pd.DataFrame(
                {ROW_CNT: range(row_cnt - len(rows) + 1, row_cnt + 1), "value": rows},
                dtype=object,
            )
        new_row_cnt, last_rows = _merge_last_rows(
            chunks, n, list(zip(sort_keys, rows, strict=True))
        )
        state.update((row_cnt + new_row_cnt, *map(list, zip(*last_rows, strict=True))))

    previous_rows = _prune_and_group_by_key(
        stream, keys, order_by, serialize_columns(*stream.columns), n
    ).applyInPandasWithState(
        update_state,
        outputStructType=f"{ROW_CNT} BIGINT, value STRING",
        stateStructType=f"{ROW_CNT} BIGINT, places ARRAY<ARRAY<BIGINT>>, rows ARRAY<STRING>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return previous_rows.select(
        ROW_CNT, deserialize_columns("value", stream.schema).alias("_row")
    ).select("_row.*", ROW_CNT)


def track_previous_folds(
    stream: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    combine: Callable[[Any, Any], Any],
    lookback: int,
) -> DataFrame:
    """For each key in a micro-batch, emit one row with the fold of ``value_col`` over all earlier batches.

    ``combine`` must accept both numbers and columns, and a value must no longer affect the result ``lookback`` rows
    later. Updating a key's state therefore needs only its last ``lookback`` rows, regardless of its row count.
    """
    state_schema = f"{order_col} BIGINT, {value_col} {dict(stream.dtypes)[value_col]}"

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        _, last_rows = _merge_last_rows(chunks, lookback, [])
        values = [value for _, value in last_rows]
        if state.exists:
            yield pd.DataFrame(
                [(*key, *state.get)],
                columns=["_key", order_col, value_col],
                dtype=object,
            )
            values.insert(0, state.get[1])
        state.update((*last_rows[-1][0], reduce(combine, values)))

    previous_folds = _prune_and_group_by_key(
        stream, keys, [order_col], col(value_col), lookback
    ).applyInPandasWithState(
        update_state,
        f"_key STRING, {state_schema}",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return previous_folds.withColumn(
        "_key", deserialize_columns("_key", stream.select(*keys).schema)
    ).select("_key.*", order_col, value_col)


def update_rolling_fold(
    batch: MicroBatch,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    combine: Callable[[Any, Any], Any],
    *,
    result: str,
) -> DataFrame:
    """Compute ``rolling_fold`` across batches, where ``batch.state`` comes from ``track_previous_folds``."""
    rows_with_state = union_all(
        validate_arrival_order(batch).withColumn("_is_new", lit(True)), batch.state
    )
    return (
        rolling_fold(
            rows_with_state, keys, [order_col], value_col, combine, result=result
        )
        .where("_is_new")
        .drop("_is_new")
    )


def deduplicate_keep_first(
    stream: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate a stream by emitting the first row of each key exactly once. Must be run in update mode.

    ``dropDuplicates`` keeps an arbitrary row per key within a micro-batch. This instead aggregates to the first row by
    ``order_col`` in Spark's state store, and emits it only in the micro-batch where its key first appears.
    Micro-batches are identified by their timestamp, which is stable across retries. The query fails if a key's true
    first row arrives after another row has been emitted for that key.
    """
    batch_timestamp = current_timestamp()
    value_cols = [name for name in stream.columns if name not in keys]
    measures = {
        "_first": first_row(order_col, "_seen_in", "_row"),
        "_key_seen_in": min_measure("_seen_in"),
    }
    first_rows = aggregate(
        stream.withColumns({"_seen_in": batch_timestamp, "_row": struct(*value_cols)}),
        keys,
        measures,
    )
    out_of_order_error = raise_error(
        "A key's first row came after a later one. Files must be delivered in arrival order."
    )
    is_new = when(col("_first._seen_in") != batch_timestamp, False).when(
        col("_key_seen_in") == batch_timestamp, True
    )
    return first_rows.where(is_new.otherwise(out_of_order_error)).select(
        *keys, "_first._row.*"
    )


def _prune_and_group_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    n: int,
) -> GroupedData:
    """Prune each key to its last ``n`` rows on the map side, then group by key.

    Stateful functions have no map-side combine of their own. The ``weight`` of the retained rows sums to the original
    row count.
    """
    sort_cols = [f"place_{i}" for i in range(len(order_by))]
    sort_exprs = (
        (col(column) if isinstance(column, str) else column).cast("long")
        for column in order_by
    )
    entries = stream.select(
        serialize_columns(*keys), value, lit(1).cast("long"), *sort_exprs
    )
    entries = entries.toDF("key", "value", "weight", *sort_cols)

    def prune_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            chunk = chunk.sort_values(sort_cols)
            reverse_rank = chunk.groupby("key", sort=False).cumcount(ascending=False)
            group_sizes = reverse_rank.groupby(chunk["key"], sort=False).transform(
                "size"
            )
            yield chunk.assign(weight=group_sizes * (reverse_rank == 0))[
                reverse_rank < n
            ]

    return entries.mapInPandas(prune_partition, entries.schema).groupBy("key")


def _merge_last_rows(
    chunks: Iterator[pd.DataFrame], n: int, last_rows: list[tuple]
) -> tuple[int, list[tuple]]:
    """Return the row count of a key's chunks before pruning, and its last ``n`` (sort key, value) pairs so far."""
    row_cnt = 0
    for chunk in chunks:
        for _, value, weight, *sort_key in chunk.to_numpy(object).tolist():
            row_cnt += weight
            last_rows.append((sort_key, value))
        last_rows = sorted(last_rows)[-n:]
    return row_cnt, last_rows
