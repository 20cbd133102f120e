"""Duration parsing and timestamp arithmetic, based on elapsed time and independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from millrace.functions.numbers import floor_div

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_DURATION_PATTERN = re.compile(rf"(-?\d+) +({'|'.join(_UNIT_MICROS)})s?")


def duration_to_micros(duration: str) -> int:
    """Parse a duration such as ``"10 minutes"`` or ``"-8 hours"`` into microseconds."""
    match = _DURATION_PATTERN.fullmatch(duration.strip())
    if match is None:
        raise ValueError(f"Expected a duration like '10 minutes', got {duration!r}")
    return int(match[1]) * _UNIT_MICROS[match[2]]


def plus(time: Column | str, duration: str) -> Column:
    """Add ``duration`` to ``time``."""
    return timestamp_micros(unix_micros(time) + duration_to_micros(duration))


def subtract_duration(time: Column | str, duration: str) -> Column:
    """Subtract ``duration`` from ``time``."""
    return timestamp_micros(unix_micros(time) - duration_to_micros(duration))


def instant(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, or null for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def period_index(time: Column | str, duration: str) -> Column:
    """Return the number of periods of length ``duration`` between the epoch and ``time``, rounded down."""
    return floor_div(unix_micros(time), duration_to_micros(duration))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, "1 day").cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_micros(unix_date(date) * duration_to_micros("1 day"))


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-02-28T07:05:00Z``, with 3 or 6 fractional digits only if needed."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = epoch + expr("INTERVAL 1 MICROSECOND") * unix_micros(time)
    fraction = pmod(unix_micros(time), lit(1_000_000))
    width = when(fraction == 0, 19).when(fraction % 1000 == 0, 23).otherwise(26)
    return concat(
        rpad(replace(utc_ntz.cast("string"), lit(" "), lit("T")), width, "0"), lit("Z")
    )
