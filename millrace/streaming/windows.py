"""Time windows whose state persists across micro-batches."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.times import instant, duration_to_micros
from millrace.operators.measures import Measures, merge_partials
from millrace.operators.ranking import RANK, descending_order, top_k
from millrace.operators.watermarks import is_window_expired
from millrace.operators.windows import (
    WINDOW_BOUNDS,
    END,
    START,
    assign_windows,
    pane_size,
    sliding,
)
from millrace.streaming.job import StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.tables import UpsertTable


def with_state_expiry(
    stream: DataFrame, time_col: str, max_delay: str | None
) -> DataFrame:
    """Set a watermark so that stateful operators evict state older than ``max_delay`` and drop rows later than that.

    The job counts dropped rows in its ``expired`` table. With ``None``, rows are processed however late they arrive
    and state grows without bound.
    """
    return stream if max_delay is None else stream.withWatermark(time_col, max_delay)


def buffer_until_window_closed(
    batch: MicroBatch,
    df: DataFrame,
    watermark: int | None,
    state_name: str = "open_rows",
) -> DataFrame:
    """Buffer windowed rows until the watermark closes their window, and return the rows of closed windows."""
    return _emit_closed_windows(
        batch, state_name, batch.with_held(state_name, df), watermark
    )


def close_windows(
    batch: MicroBatch,
    partials_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    watermark: int | None,
    state_name: str = "open_windows",
) -> DataFrame:
    """Merge a batch's partial aggregates into the open windows, and return the final aggregates of closed windows."""
    merged_df = batch.cache(
        merge_partials(
            batch.with_held(state_name, partials_df), [*keys, *WINDOW_BOUNDS], measures
        )
    )
    return _emit_closed_windows(batch, state_name, merged_df, watermark)


def stream_top_counts(
    job: StreamJob, counts_df: DataFrame, item_col: str, count_col: str, k: int
) -> DataFrame:
    """Stream updates to each window's top ``k`` ranks, given streaming counts per window and integer item.

    Counts never decrease, so a window's new top-k is a subset of its previous top-k plus the top-k of the updated
    counts. State is limited to ``k`` entries per window. Ties are broken by the lowest item.
    """

    def get_batch_top_k(batch: MicroBatch) -> DataFrame:
        top_k_df = top_k(batch.rows, [START], descending_order(count_col, item_col), k)
        return top_k_df.select(unix_micros(START).alias(START), item_col, count_col)

    def update_top_k(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        item_counts = dict(zip(*state.get, strict=True)) if state.exists else {}
        for pdf in pdf_iter:
            for item, count in zip(
                pdf[item_col].tolist(), pdf[count_col].tolist(), strict=True
            ):
                item_counts[item] = max(count, item_counts.get(item, count))
        items = sorted(item_counts, key=lambda item: (-item_counts[item], item))[:k]
        state.update((items, counts := [item_counts[item] for item in items]))
        yield pd.DataFrame(
            {
                START: key[0],
                RANK: range(1, len(items) + 1),
                item_col: items,
                count_col: counts,
            },
            dtype=object,
        )

    output_schema = f"{START} BIGINT, {RANK} INT, {item_col} {dict(counts_df.dtypes)[item_col]}, {count_col} BIGINT"
    by_window = job.relay(counts_df, get_batch_top_k, mode="update").groupBy(START)
    state_schema = "items ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    ranked_df = by_window.applyInPandasWithState(
        update_top_k, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return ranked_df.withColumn(START, timestamp_micros(START))


def update_chained_windows(
    batch: MicroBatch,
    first_stage: UpsertTable,
    second_stage: UpsertTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the second stage for the windows that this batch updated in the first stage.

    ``transform`` receives all first-stage results of the changed windows, and may use operations that streaming
    DataFrames don't support, such as ranking. Its output replaces the previous results for those windows.
    """
    changed_windows_df = first_stage.written_by(batch.id).select(START)
    results_df = transform(
        first_stage.read(before=batch.id + 1, matching=changed_windows_df)
    )
    second_stage.write(
        results_df,
        batch.id,
        replacing=second_stage.read(before=batch.id, matching=changed_windows_df),
    )


def update_sliding_windows(
    batch: MicroBatch,
    panes: UpsertTable,
    windows: UpsertTable,
    size: str,
    slide: str,
    agg_exprs: Sequence[Column],
) -> None:
    """Recompute ``agg_exprs`` for the sliding windows whose panes this batch updated.

    Aggregating by pane adds each row to the state once, rather than once per overlapping window.
    """
    pane_micros = duration_to_micros(pane_size(size, slide))
    pane_starts = sequence(
        unix_micros(START), unix_micros(END) - pane_micros, lit(pane_micros)
    )
    changed_windows_df = (
        assign_windows(panes.written_by(batch.id), sliding(START, size, slide))
        .select(*WINDOW_BOUNDS)
        .distinct()
    )
    pane_keys_df = changed_windows_df.select(explode(pane_starts).alias(START)).select(
        timestamp_micros(START).alias(START)
    )
    windowed_panes_df = assign_windows(
        panes.read(before=batch.id + 1, matching=pane_keys_df),
        sliding(START, size, slide),
    )
    windows.write(
        windowed_panes_df.join(changed_windows_df, START, "left_semi")
        .groupBy(*windows.keys)
        .agg(*agg_exprs),
        batch.id,
    )


def _emit_closed_windows(
    batch: MicroBatch, state_name: str, df: DataFrame, watermark: int | None
) -> DataFrame:
    is_closed = is_window_expired(watermark=instant(watermark)) | batch.is_last
    batch.hold(state_name, df.where(~is_closed))
    return df.where(is_closed)
