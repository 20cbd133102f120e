from pyspark.sql.functions import col

from millrace.operators.watermarks import (
    WATERMARK,
    is_behind_watermark,
    is_window_expired,
    with_watermark,
)
from millrace.operators.windows import assign_windows, tumbling
from tests.support.events import events, select_in_seconds
from tests.support.results import assert_rows


def test_watermark_uses_only_preceding_rows_and_never_decreases(spark):
    watermarked_df = with_watermark(
        events(spark, [None, 10, 3, None, 20, 1]), "time", "seq", "2 seconds"
    )
    assert_rows(
        select_in_seconds(watermarked_df, "seq", WATERMARK),
        enumerate([None, None, 8, 8, 8, 18]),
    )


def test_watermark_is_minimum_across_inputs(spark):
    df = events(spark, [10, 50, 20, 60, 0], keys=["a", "a", "b", "b", "a"])
    watermarked_df = with_watermark(
        df, "time", "seq", inputs=[col("key") == "a", col("key") == "b"]
    )
    assert_rows(
        select_in_seconds(watermarked_df, "seq", WATERMARK),
        enumerate([None, None, None, 20, 50]),
    )


def test_per_key_watermarks_are_independent(spark):
    watermarked_df = with_watermark(
        events(spark, [10, 50, 20, 60], keys=["a", "b", "a", "b"]),
        "time",
        "seq",
        per=["key"],
    )
    assert_rows(
        select_in_seconds(watermarked_df, "seq", WATERMARK),
        enumerate([None, None, 10, 50]),
    )


def test_row_can_be_behind_watermark_before_its_window_expires(spark):
    watermarked_df = with_watermark(
        events(spark, [10, 50, 50, 20, 60, 59, 65, 59]), "time", "seq"
    )
    windowed_df = assign_windows(watermarked_df, tumbling("time", "1 minute"))
    assert_rows(
        windowed_df.filter(is_behind_watermark("time")).select("seq"),
        [(3,), (5,), (7,)],
    )
    assert_rows(windowed_df.filter(is_window_expired()).select("seq"), [(5,), (7,)])
    assert_rows(
        windowed_df.filter(is_window_expired("5 seconds")).select("seq"), [(7,)]
    )
