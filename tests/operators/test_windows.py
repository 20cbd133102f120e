import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, bit_or, char, col, concat, explode
from pyspark.sql.types import StructType

from millrace.functions.times import instant, iso_text
from millrace.operators.measures import (
    Accumulator,
    Measure,
    max_measure,
    min_measure,
    row_count,
    total,
)
from millrace.operators.sorted_groups import scan_groups
from millrace.operators.windows import (
    WINDOW_BOUNDS,
    accumulate_windows,
    aggregate_sliding_windows,
    aggregate_windows,
    assign_windows,
    between,
    calendar_months,
    process_windows,
    reduce_windows,
    result_time,
    sliding,
    tumbling,
)
from tests.support.events import events, select_in_seconds, table
from tests.support.results import assert_rows, to_sorted_tuples


def _concat(earlier, later):
    return concat(earlier, later)


def _get_window_bounds(df, windows):
    return select_in_seconds(assign_windows(df, windows), "seq", *WINDOW_BOUNDS)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    df = events(spark, [0, 9.999999, 10, -0.000001, None])
    assert_rows(
        _get_window_bounds(df, tumbling("time", "10 seconds")),
        [(0, 0, 10), (1, 0, 10), (2, 10, 20), (3, -10, 0)],
    )


@pytest.mark.parametrize("offset", ["15 seconds", "-15 seconds", "315 seconds"])
def test_offset_can_be_negative_or_longer_than_slide(spark, offset):
    windows = sliding("time", "60 seconds", "30 seconds", offset)
    assert_rows(
        _get_window_bounds(events(spark, [120]), windows), [(0, 75, 135), (0, 105, 165)]
    )


def test_slide_longer_than_window_size_leaves_gaps(spark):
    windows = sliding("time", "2 seconds", "10 seconds")
    assert_rows(
        _get_window_bounds(events(spark, [1, 2, 9, 10, None]), windows),
        [(0, 0, 2), (3, 10, 12)],
    )


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="positive"):
        tumbling("time", "0 seconds")


def test_calendar_months_use_utc_and_handle_leap_days(spark):
    text_df = table(
        spark,
        "text STRING",
        [("2024-02-29T23:59:59Z",), ("2024-03-01T00:00:00Z",), (None,)],
    )
    months_df = assign_windows(
        text_df.select(col("text").cast("timestamp").alias("time")),
        calendar_months("time"),
    )
    assert_rows(
        months_df.select(*map(iso_text, WINDOW_BOUNDS)),
        [
            ("2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z"),
            ("2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z"),
        ],
    )


def test_custom_assigner_can_assign_row_to_multiple_windows(spark):
    shifts = array(
        *(
            between(instant(start * 10**6), instant(end * 10**6))
            for start, end in [(0, 8), (6, 20)]
        )
    )
    matching_shifts = F.filter(
        shifts, lambda shift: (shift.start <= col("time")) & (col("time") < shift.end)
    )
    counts_df = aggregate_windows(
        events(spark, [1, 7, 25]), [], explode(matching_shifts), {"n": row_count()}
    )
    assert_rows(select_in_seconds(counts_df), [(0, 8, 2), (6, 20, 1)])


def test_pane_aggregation_matches_direct_sliding_aggregation(spark):
    df = events(spark, [seq * 7 % 50 for seq in range(60)], range(60))
    measures = {"sum": total("value")}
    window_args = "10 seconds", "4 seconds", "3 seconds"
    expected_df = aggregate_windows(
        df, ["key"], sliding("time", *window_args), measures
    )
    assert_rows(
        aggregate_sliding_windows(df, ["key"], "time", measures, *window_args),
        to_sorted_tuples(expected_df),
    )


def test_result_time_stays_in_source_window_when_chaining_aggregations(spark):
    df = events(spark, [1, 2, 9, 10], [1, 2, 4, 8], ["a", "a", "b", "a"])
    sums_df = aggregate_windows(
        df, ["key"], tumbling("time", "10 seconds"), {"sum": total("value")}
    )
    timestamped_df = sums_df.withColumn("time", result_time())
    max_df = aggregate_windows(
        timestamped_df, [], tumbling("time", "10 seconds"), {"max": max_measure("sum")}
    )
    assert_rows(select_in_seconds(max_df), [(0, 10, 4), (10, 20, 8)])


def test_supports_custom_accumulator(spark):
    measures = {
        "low": min_measure("value"),
        "high": max_measure("value"),
        "bits": Measure(col("value"), bit_or),
    }
    accumulator = Accumulator(
        measures, {"range": col("high") - col("low"), "flags": bit_count("bits")}
    )
    result_df = accumulate_windows(
        events(spark, [1, 2, 3], [1, 8, 9]),
        [],
        tumbling("time", "1 minute"),
        accumulator,
    )
    assert_rows(result_df.select("range", "flags"), [(8, 2)])


def test_process_function_receives_key_bounds_and_all_window_rows(spark):
    def find_increases(window, rows):
        key, start, end = window
        for earlier, later in pairwise(row.value for row in rows):
            if later > earlier:
                yield key, int(start.timestamp()), int(end.timestamp()), later

    def process_groups(df, group_cols):
        return scan_groups(
            df,
            group_cols,
            ["seq"],
            find_increases,
            StructType.fromDDL("key STRING, a INT, z INT, value INT"),
        )

    df = events(spark, [1, 2, 3, 4, 11, 12], values=[1, 5, 2, 3, 9, 8])
    result_df = process_windows(
        df, ["key"], tumbling("time", "10 seconds"), process_groups
    )
    assert_rows(result_df, [("k", 0, 10, 5), ("k", 0, 10, 3)])


def test_reduce_preserves_order_across_chunks_and_blocks(spark):
    df = events(
        spark, range(52), [ord(letter) for letter in string.ascii_letters]
    ).repartition(3)
    result_df = reduce_windows(
        df,
        ["key"],
        tumbling("time", "1 minute"),
        "seq",
        char("value"),
        _concat,
        chunk_rows=3,
    )
    assert_rows(result_df.select("record"), [(string.ascii_letters,)])
