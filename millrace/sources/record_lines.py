"""Text layouts for the ride, fare and person records that depots exchange, with a strict parser.

Spark's CSV reader trims, unquotes and accepts many number and timestamp formats, so it would accept malformed lines.
These layouts have no quoting, and any line that does not match exactly is rejected.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    when,
)

from millrace.functions.numbers import is_finite
from millrace.functions.text import float_text
from millrace.functions.times import iso_text
from millrace.sources.text_files import LINE

IS_VALID = "is_valid"


class FieldFormat(NamedTuple):
    """A field's regex pattern, parser (which returns null for an invalid value) and formatter."""

    pattern: str
    parse: Callable[[Column], Column]
    print: Callable[[Column], Column] = lambda value: value.cast("string")


def _integer_format(spark_type: str) -> FieldFormat:
    return FieldFormat("-?[0-9]+", lambda text: text.try_cast(spark_type))


def _parse_finite_float(text: Column) -> Column:
    value = text.try_cast("float")
    return when(is_finite(value), value)


BIGINT = _integer_format("bigint")
INT = _integer_format("int")
SMALLINT = _integer_format("smallint")
FLOAT = FieldFormat(r"-?[0-9]+(?:\.[0-9]+)?", _parse_finite_float, float_text)
TEXT = FieldFormat("[^,]*", lambda text: text)
INSTANT = FieldFormat(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z",
    lambda text: text.try_cast("timestamp"),
    iso_text,
)
START_OR_END = FieldFormat(
    "(?:START|END)",
    lambda text: text == "START",
    lambda is_start: when(is_start, "START").when(~is_start, "END"),
)


@dataclass(frozen=True)
class RecordLayout:
    """The comma-separated fields of a line, in order."""

    fields: Mapping[str, FieldFormat]

    def print(self, record: Column | None = None) -> Column:
        """Format a row, or the struct column ``record``, as a line. Nulls are rendered as ``null``."""
        formatted_fields = (
            fmt.print(col(name) if record is None else record[name])
            for name, fmt in self.fields.items()
        )
        return concat_ws(",", *map(_coalesce_null_literal, formatted_fields))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add ``is_valid`` and the typed fields, which are all null for an invalid line. Also works on streams."""
        line_pattern = ",".join(fmt.pattern for fmt in self.fields.values())
        split_df = lines.withColumn(
            "_parts", when(col(LINE).rlike(rf"\A{line_pattern}\z"), split(LINE, ","))
        )
        parsed_df = split_df.withColumns(
            {
                name: fmt.parse(get("_parts", index))
                for index, (name, fmt) in enumerate(self.fields.items())
            }
        )
        validated_df = parsed_df.withColumn(
            IS_VALID, reduce(operator.and_, map(isnotnull, self.fields))
        )
        field_cols = (
            when(col(IS_VALID), col(name)).alias(name) for name in self.fields
        )
        # The generator blocks Catalyst's predicate pushdown. A pushed-down filter would reparse the line for each field.
        return validated_df.select(
            *lines.columns, inline(array(struct(IS_VALID, *field_cols)))
        )


RIDE_LAYOUT = RecordLayout(
    {
        "ride_id": BIGINT,
        "is_start": START_OR_END,
        "event_time": INSTANT,
        "start_lon": FLOAT,
        "start_lat": FLOAT,
        "end_lon": FLOAT,
        "end_lat": FLOAT,
        "passenger_cnt": SMALLINT,
        "taxi_id": BIGINT,
        "driver_id": BIGINT,
    }
)
RIDE_WITH_CELLS_LAYOUT = RecordLayout(
    {**RIDE_LAYOUT.fields, "start_cell": INT, "end_cell": INT}
)
FARE_LAYOUT = RecordLayout(
    {
        "ride_id": BIGINT,
        "taxi_id": BIGINT,
        "driver_id": BIGINT,
        "start_time": INSTANT,
        "payment_type": TEXT,
        "tip": FLOAT,
        "tolls": FLOAT,
        "total_fare": FLOAT,
    }
)


def format_ride_and_fare(ride: Column, fare: Column) -> Column:
    """Format ride and fare structs as ``<ride line / fare line>``."""
    return concat(
        lit("<"), RIDE_LAYOUT.print(ride), lit(" / "), FARE_LAYOUT.print(fare), lit(">")
    )


def format_person(name_col: str, age_col: str) -> Column:
    """Format a person as ``Ada: age 36``."""
    return concat(
        _coalesce_null_literal(col(name_col)),
        lit(": age "),
        _coalesce_null_literal(col(age_col).cast("string")),
    )


def _coalesce_null_literal(text: Column) -> Column:
    return coalesce(text, lit("null"))
