import pytest
from pyspark.sql.functions import col

from millrace.operators.eviction import (
    IS_KEPT,
    keep_last_n,
    flag_within_delta,
    flag_recent,
)
from millrace.operators.firing import (
    FIRING_KIND,
    FIRING_NO,
    ROWS_AGO,
    get_contents_at_firings,
    filter_count_firings,
    aggregate_count_windows,
    fire_at_close,
    fire_every_n_rows,
    fire_with_lateness,
)
from millrace.operators.measures import row_count, total
from millrace.operators.watermarks import with_watermark
from millrace.operators.windows import START, tumbling
from tests.support.events import events, select_in_seconds
from tests.support.results import assert_rows


@pytest.fixture
def one_to_seven(spark):
    return events(spark, range(7), values=range(1, 8))


def test_count_trigger_is_cumulative_and_omits_remainder(one_to_seven):
    firings_df = fire_every_n_rows(
        one_to_seven, ["key"], "seq", {"sum": total("value")}, 3
    )
    assert_rows(firings_df.select(FIRING_NO, "sum"), [(1, 6), (2, 21)])


def test_purging_count_windows_do_not_overlap(one_to_seven):
    windows_df = aggregate_count_windows(
        one_to_seven, ["key"], "seq", {"sum": total("value")}, 3
    )
    assert_rows(windows_df.select("row_cnt", "sum"), [(3, 6), (6, 15), (7, 7)])
    assert_rows(
        filter_count_firings(windows_df, 3).select(FIRING_NO, "sum"), [(1, 6), (2, 15)]
    )


def test_count_trigger_rejects_zero_count(one_to_seven):
    with pytest.raises(ValueError, match="every 0 rows"):
        fire_every_n_rows(one_to_seven, ["key"], "seq", {}, 0)


@pytest.mark.parametrize(("every", "keep"), [(3, 2), (2, 5), (3, 0), (1, 1)])
def test_window_contents_at_each_firing_match_sequential_reference(
    one_to_seven, every, keep
):
    buffer, expected = [], []
    for value in range(1, 8):
        buffer.append(value)
        if value % every == 0:
            expected += [
                (value // every, buffered_value, value - buffered_value)
                for buffered_value in buffer
            ]
            buffer = buffer[max(len(buffer) - keep, 0) :]
    contents_df = get_contents_at_firings(
        one_to_seven.withColumn("row_cnt", col("value")), every, keep
    )
    assert_rows(
        contents_df.filter(col(FIRING_NO) <= 7 // every).select(
            FIRING_NO, "value", ROWS_AGO
        ),
        expected,
    )


def test_far_future_event_closes_earlier_windows_but_end_of_input_does_not(spark):
    df = events(spark, [1, 11, 2, 10**10, 3], keys=["a", "a", "a", "b", "a"])
    closed_df = fire_at_close(
        df, ["key"], "time", "seq", "10 seconds", "2 seconds", {"n": row_count()}
    )
    assert_rows(
        select_in_seconds(closed_df, "key", START, "fired_seq", "n"),
        [("a", 0, 3, 2), ("a", 10, 3, 1)],
    )


def test_each_row_within_allowed_lateness_refires_its_window(spark):
    watermarked_df = with_watermark(
        events(spark, [1, 12, 3, 15, 4, 31, 25]), "time", "seq"
    )
    windows = tumbling("time", "10 seconds")
    firings_df = fire_with_lateness(
        watermarked_df, ["key"], windows, "seq", "5 seconds", {"n": row_count()}
    )
    assert_rows(
        select_in_seconds(firings_df, START, FIRING_NO, FIRING_KIND, "n"),
        [
            (0, 1, "on_time", 1),
            (0, 2, "late", 2),
            (10, 1, "on_time", 2),
            (20, 1, "late", 1),
            (30, 1, "on_time", 1),
        ],
    )


def test_count_eviction_uses_arrival_order(spark):
    df = events(spark, [9, 8, 7, 0], keys=[None, None, None, "a"])
    assert_rows(
        keep_last_n(df, ["key"], "seq", 2).select("seq", "evicted_cnt"),
        [(1, 1), (2, 1), (3, 0)],
    )


def test_delta_eviction_evicts_at_threshold_and_supports_custom_delta(spark):
    df = events(spark, range(4), values=[1, 5, 8, 10])
    assert_rows(
        flag_within_delta(df, ["key"], "seq", "value", 5)
        .filter(IS_KEPT)
        .select("value"),
        [(8,), (10,)],
    )
    by_ratio_df = flag_within_delta(
        df, ["key"], "seq", "value", 3, delta=lambda value, last: last / value
    )
    assert_rows(by_ratio_df.filter(IS_KEPT).select("value"), [(5,), (8,), (10,)])


def test_time_eviction_evicts_at_cutoff(spark):
    retained_df = flag_recent(
        events(spark, [10, 1, 5, 6]), ["key"], "time", "5 seconds"
    ).filter(IS_KEPT)
    assert_rows(select_in_seconds(retained_df, "time"), [(6,), (10,)])
