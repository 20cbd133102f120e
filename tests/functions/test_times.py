import pytest
from pyspark.sql.functions import lit

from millrace.functions.times import iso_text, duration_to_micros, plus
from tests.support.events import events


@pytest.mark.parametrize(
    ("duration", "expected"),
    [("1 microsecond", 1), ("10 minutes", 600_000_000), ("-8 hours", -28_800_000_000)],
)
def test_parses_durations(duration, expected):
    assert duration_to_micros(duration) == expected


@pytest.mark.parametrize("duration", ["", "10", "1 month", "1.5 hours"])
def test_rejects_malformed_and_variable_length_durations(duration):
    with pytest.raises(ValueError, match="duration"):
        duration_to_micros(duration)


def test_adding_one_day_adds_24_hours_across_dst_transition(spark):
    before_dst = lit("2024-03-09T12:00:00Z").cast("timestamp")
    assert (
        spark.range(1).select(iso_text(plus(before_dst, "1 day"))).first()[0]
        == "2024-03-10T12:00:00Z"
    )


def test_iso_text_formats_in_utc_during_session_time_zone_dst_gap(spark):
    text = "2024-03-10T02:30:00Z"
    assert (
        spark.range(1).select(iso_text(lit(text).cast("timestamp"))).first()[0] == text
    )


def test_iso_text_uses_minimal_fractional_second_precision(spark):
    formatted_df = events(spark, [0, 0.25, 0.00025, -0.000001, None]).select(
        iso_text("time")
    )
    assert [row[0] for row in formatted_df.collect()] == [
        "1970-01-01T00:00:00Z",
        "1970-01-01T00:00:00.250Z",
        "1970-01-01T00:00:00.000250Z",
        "1969-12-31T23:59:59.999999Z",
        None,
    ]
