"""Tests for parsing and formatting record lines. All malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from millrace.sources.record_lines import FARE_LAYOUT, IS_VALID, RIDE_LAYOUT
from millrace.sources.tables import read_table
from tests.support.events import get_physical_plan, table
from tests.support.results import assert_rows, to_sorted_tuples

VALID_RIDE_LINE = (
    "7,END,2024-02-29T07:05:00.25Z,-74,40.5,-73.75,40.75,002,-1,9223372036854775807"
)


def _parse(spark, layout, lines):
    return layout.parse(table(spark, "line STRING", [(line,) for line in lines]))


def test_parses_valid_line(spark):
    expected_values = (
        7,
        False,
        1709190300250000,
        -74.0,
        40.5,
        -73.75,
        40.75,
        2,
        -1,
        2**63 - 1,
    )
    assert_rows(
        _parse(spark, RIDE_LAYOUT, [VALID_RIDE_LINE]),
        [(VALID_RIDE_LINE, True, *expected_values)],
    )


def test_malformed_line_sets_all_fields_to_null(spark):
    corruptions = [
        ("7,", " 7,"),
        ("7,", '"7",'),
        ("7,", "+7,"),
        ("7,", "٧,"),
        ("7,", ","),
        ("END", "end"),
        ("2024", "2023"),
        ("07:05:00", "24:00:00"),
        ("07:05:00", "23:59:60"),
        (".25Z", ".1234567Z"),
        (".25Z", "+00:00"),
        ("40.5", "NaN"),
        ("40.5", "4e1"),
        ("40.5", "40."),
        ("40.5", "40,5"),
        ("40.5", "4" * 40),
        ("002", "32768"),
        ("807", "808"),
        ("807", "807,"),
        ("807", "807\u2028"),
    ]
    lines = [
        "",
        "ride_id,is_start",
        *(VALID_RIDE_LINE.replace(old, new, 1) for old, new in corruptions),
    ]
    assert_rows(
        _parse(spark, RIDE_LAYOUT, lines),
        [(line, False, *[None] * 10) for line in lines],
    )


@pytest.mark.parametrize("payment_type", ["", ' "card" '])
def test_payment_type_accepts_arbitrary_text(spark, payment_type):
    parsed_df = _parse(
        spark, FARE_LAYOUT, [f"1,2,3,2024-02-28T00:00:00Z,{payment_type},0,0,5"]
    )
    assert_rows(parsed_df.select(IS_VALID, "payment_type"), [(True, payment_type)])


@pytest.mark.parametrize(
    ("layout", "name"), [(RIDE_LAYOUT, "taxi_rides"), (FARE_LAYOUT, "taxi_fares")]
)
def test_records_without_nulls_round_trip_through_print_and_parse(
    spark, sample_data, layout, name
):
    records_df = (
        read_table(spark, str(sample_data), name).select(*layout.fields).dropna()
    )
    assert_rows(
        layout.parse(records_df.select(layout.print().alias("line"))).select(
            *layout.fields
        ),
        to_sorted_tuples(records_df),
    )


def test_filtering_on_is_valid_does_not_repeat_parsing(spark):
    parsed_df = RIDE_LAYOUT.parse(
        spark.range(3).select(col("id").cast("string").alias("line"))
    )
    assert get_physical_plan(parsed_df.filter(IS_VALID)).upper().count("RLIKE") == 1
