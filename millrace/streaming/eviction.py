"""Streaming windows with time-based eviction, which retain only their most recent rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.times import duration_to_micros
from millrace.streaming.packing import serialize_columns, deserialize_columns

_AGGREGATE_FIELDS = ("time", "kept_cnt", "kept_sum", "evicted_cnt")


def sum_recent_values(
    stream: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    value_col: str,
    retention: str,
) -> DataFrame:
    """Aggregate each window's recent rows, as defined by ``flag_recent``. The result must be run in update mode.

    The output has ``latest_time``, ``kept_cnt``, ``kept_sum`` and ``evicted_cnt``. Eviction is permanent, so rows are
    evicted and pre-aggregated by timestamp before the shuffle, and state holds only the retained partial aggregates.
    """
    retention_micros = duration_to_micros(retention)

    def evict_before_shuffle(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            max_time = chunk.groupby("key", sort=False)["time"].transform("max")
            is_evicted = chunk["time"] <= max_time - retention_micros
            chunk.loc[is_evicted, ["kept_cnt", "kept_sum", "evicted_cnt"]] = 0, 0, 1
            chunk["time"] = chunk["time"].mask(is_evicted, max_time)
            yield chunk.groupby(["key", "time"], as_index=False, sort=False).sum()

    def evict_and_update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        partials = [
            [chunk[name].to_numpy() for name in _AGGREGATE_FIELDS] for chunk in chunks
        ]
        if state.exists:
            partials.append(state.get)
        times, counts, sums, evicted_counts = map(
            np.concatenate, zip(*partials, strict=True)
        )
        is_retained = times > times.max() - retention_micros
        evicted_cnt = int(evicted_counts.sum() + counts[~is_retained].sum())
        state.update(
            (
                *(column[is_retained].tolist() for column in (times, counts, sums)),
                [evicted_cnt],
            )
        )
        totals = (
            *key,
            times.max(),
            counts[is_retained].sum(),
            sums[is_retained].sum(),
            evicted_cnt,
        )
        yield pd.DataFrame([totals], columns=["key", *_AGGREGATE_FIELDS], dtype=object)

    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    partials_df = stream.select(
        serialize_columns(*group_cols),
        unix_micros(time_col),
        one,
        col(value_col).cast("double"),
        zero,
    )
    partials_df = partials_df.toDF("key", *_AGGREGATE_FIELDS)
    totals_df = (
        partials_df.mapInPandas(evict_before_shuffle, partials_df.schema)
        .groupBy("key")
        .applyInPandasWithState(
            evict_and_update_state,
            outputStructType=partials_df.schema.toNullable(),
            stateStructType="times ARRAY<BIGINT>, counts ARRAY<BIGINT>, sums ARRAY<DOUBLE>, evicted ARRAY<BIGINT>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    windows_df = totals_df.withColumn(
        "key", deserialize_columns("key", stream.select(*group_cols).schema)
    )
    return windows_df.select(
        "key.*", timestamp_micros("time").alias("latest_time"), *_AGGREGATE_FIELDS[1:]
    )
