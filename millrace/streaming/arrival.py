"""Validate arrival order across micro-batches, merge feeds in that order, and derive watermarks from it."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, struct, when

from millrace.functions.times import instant, duration_to_micros
from millrace.operators.measures import (
    Measures,
    aggregate,
    max_measure,
    min_measure,
    row_count,
)
from millrace.operators.unions import INPUT
from millrace.operators.watermarks import (
    WATERMARK,
    max_event_time_measures,
    with_watermark,
)
from millrace.session import get_shuffle_partitions
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.tables import AppendTable

SEQ = "seq"


class OutOfOrderInputError(RuntimeError):
    """Raised when a feed delivers rows whose ``seq`` is not greater than the last one processed."""


class WatermarkedRows(NamedTuple):
    """Rows with a ``watermark_time`` column, and the watermark after the last row in epoch microseconds."""

    rows: DataFrame
    watermark: int | None


def repartition_for_reuse(stream: DataFrame) -> DataFrame:
    """Repartition a feed across all tasks, so that query branches using the same columns share a single read."""
    return stream.repartition(get_shuffle_partitions(stream.sparkSession), SEQ)


def validate_arrival_order(batch: MicroBatch) -> DataFrame:
    """Check that the batch's rows follow all previously processed rows, and return them."""
    _scan_and_update_marks(batch, {}, _single_feed_predicates())
    return batch.rows


def update_running_max(batch: MicroBatch, name: str, value: Column) -> int | None:
    """Update and return the running maximum of an integer column, including this batch. Row order does not matter."""
    _scan_and_update_marks(batch, {name: max_measure(value)}, {})
    return batch.marks[name]


def latest_time(
    batch: MicroBatch, time_col: str, inputs: Sequence[Column] = ()
) -> int | None:
    """Return the maximum event time so far in epoch microseconds, or that of the slowest of ``inputs`` if given."""
    max_time_measures = max_event_time_measures(time_col, inputs)
    _scan_and_update_marks(batch, max_time_measures, {})
    return _min_across_feeds(batch, max_time_measures)


def assign_watermarks(
    batch: MicroBatch, time_col: str, delay: str | None, inputs: Sequence[Column] = ()
) -> WatermarkedRows:
    """Apply ``with_watermark`` to the batch's rows, continuing from previous batches.

    A ``delay`` of ``None`` allows unbounded out-of-order event times: the watermark stays null.
    """
    if delay is None:
        return WatermarkedRows(
            validate_arrival_order(batch).withColumn(WATERMARK, instant(None)), None
        )
    max_time_measures = max_event_time_measures(time_col, inputs)
    previous_marks = dict(batch.marks)
    num_rows = _scan_and_update_marks(
        batch, max_time_measures, _single_feed_predicates()
    )
    watermarked_df = with_watermark(
        batch.rows,
        time_col,
        SEQ,
        delay,
        inputs=inputs,
        clocks_before=previous_marks,
        row_total=num_rows,
    )
    return WatermarkedRows(
        watermarked_df,
        _min_across_feeds(batch, max_time_measures, less=duration_to_micros(delay)),
    )


def route_late_rows(
    batch: MicroBatch,
    watermarked_df: DataFrame,
    is_late: Column,
    side_table: AppendTable,
) -> DataFrame:
    """Write late rows to a side table with their original columns, and return the on-time rows."""
    watermarked_df = batch.cache(watermarked_df)
    side_table.write(
        watermarked_df.filter(is_late).select(*batch.rows.columns), batch.id
    )
    return watermarked_df.filter(~is_late).drop(WATERMARK)


def merge_feeds(batch: MicroBatch, feeds: Sequence[str]) -> DataFrame:
    """Put connected feeds into one arrival order, although their files are picked up independently.

    Returns the rows that no feed can still deliver anything ahead of. The others wait until every feed has reached
    their ``seq``, so a quiet feed holds up the rest.
    """
    batch.row_total = _scan_and_update_marks(
        batch, {}, {feed: col(INPUT) == feed for feed in feeds}
    )
    min_last_seq = _min_across_feeds(batch, [f"last_seq_{feed}" for feed in feeds])
    return batch.wait_for("ahead_of_other_feeds", batch.rows, col(SEQ), min_last_seq)


def merge_feeds_with_watermark(
    batch: MicroBatch, feeds: Sequence[str], time_col: str
) -> WatermarkedRows:
    """Run ``merge_feeds`` and derive the watermark from the slowest feed. Feed order breaks ties on ``seq``."""
    sort_key = struct(
        SEQ, array_position(lit(list(feeds)), col(INPUT)).alias("feed_no")
    )
    merged_df = merge_feeds(batch, feeds).withColumn("_turn", sort_key)
    inputs = [col(INPUT) == feed for feed in feeds]
    previous_marks = dict(batch.marks)
    max_time_measures = max_event_time_measures(time_col, inputs)
    _update_high_water_marks(
        batch, aggregate(merged_df, [], max_time_measures).first().asDict()
    )
    watermarked_df = with_watermark(
        merged_df, time_col, "_turn", inputs=inputs, clocks_before=previous_marks
    )
    return WatermarkedRows(
        watermarked_df.drop("_turn"), _min_across_feeds(batch, max_time_measures)
    )


def _min_across_feeds(
    batch: MicroBatch, mark_names: Iterable[str], less: int = 0
) -> int | None:
    marks = [batch.marks[name] for name in mark_names]
    return None if None in marks else min(marks) - less


def _single_feed_predicates() -> dict[str, Column]:
    return {"input": lit(True)}


def _scan_and_update_marks(
    batch: MicroBatch, max_measures: Measures, ordered_feeds: Mapping[str, Column]
) -> int:
    """Cache and count the batch's rows, update high-water marks and validate the given feeds' order in one pass."""
    seq_by_feed = {
        feed: when(predicate, col(SEQ)) for feed, predicate in ordered_feeds.items()
    }
    max_measures = {
        **max_measures,
        **{f"last_seq_{feed}": max_measure(seq) for feed, seq in seq_by_feed.items()},
    }
    measures = {
        **max_measures,
        **{f"first_seq_{feed}": min_measure(seq) for feed, seq in seq_by_feed.items()},
    }
    stats = aggregate(
        batch.cache_rows(), [], {**measures, "row_total": row_count()}
    ).first()

    for feed in ordered_feeds:
        first_seq = stats[f"first_seq_{feed}"]
        last_processed_seq = batch.marks.get(f"last_seq_{feed}")
        if (
            None not in (first_seq, last_processed_seq)
            and first_seq <= last_processed_seq
        ):
            raise OutOfOrderInputError(
                f"Micro-batch {batch.id} holds seq {first_seq}, but seq {last_processed_seq} has been processed already. "
                "Files must be delivered in arrival order, or all be read in one micro-batch."
            )
    _update_high_water_marks(batch, {name: stats[name] for name in max_measures})
    return stats.row_total or 0


def _update_high_water_marks(
    batch: MicroBatch, batch_maxima: Mapping[str, int | None]
) -> None:
    for name, value in batch_maxima.items():
        batch.marks[name] = max({batch.marks.get(name), value} - {None}, default=None)
