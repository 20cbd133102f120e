"""Mergeable aggregates.

A measure defines a per-row value and a function that merges those values. Partial aggregates merge the same way, so one
definition works for panes, sessions, running totals and streaming state kept between micro-batches.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, try_divide, when


class Measure(NamedTuple):
    """A per-row value and an aggregate function that ignores nulls and returns its input type."""

    value: Column
    merge: Callable[[Column], Column]


Measures = Mapping[str, Measure]


class Accumulator(NamedTuple):
    """A user-defined aggregate: the measures to accumulate and the final result columns derived from them."""

    measures: Measures
    finish: Mapping[str, Column]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(_to_column(value), F.sum)


def row_count(condition: Column | str | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    increment = (
        lit(1) if condition is None else when(_to_column(condition), 1).otherwise(0)
    )
    return total(increment.cast("long"))


def min_measure(value: Column | str) -> Measure:
    """Return a measure for the minimum of ``value``."""
    return Measure(_to_column(value), F.min)


def max_measure(value: Column | str) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(_to_column(value), F.max)


def first_row(order: str, *fields: str, where: Column | None = None) -> Measure:
    """Select a struct of ``order`` and ``fields`` from the first row, optionally among rows matching ``where``."""
    row = struct(order, *fields)
    return min_measure(row if where is None else when(where, row))


def last_row(order: str, *fields: str, where: Column | None = None) -> Measure:
    """Like ``first_row``, but select from the last row."""
    return max_measure(first_row(order, *fields, where=where).value)


def min_by_row(value: str, order: str, *fields: str) -> Measure:
    """Select a struct of the given columns from the row with the minimum value. Ties go to the earliest row."""
    return min_measure(struct(value, order, *fields))


def max_by_row(value: str, order: str, *fields: str) -> Measure:
    """Select a struct of the given columns from the row with the maximum value. Ties go to the lowest integer ``order``."""
    return max_measure(
        struct(value, bitwise_not(order).alias("_earliness"), order, *fields)
    )


def mean(value: str, *, named: str, count_named: str) -> Accumulator:
    """Return an accumulator for the arithmetic mean of ``value``, tracked as a count and a sum."""
    measures = {count_named: row_count(col(value).isNotNull()), "_sum": total(value)}
    return Accumulator(
        measures,
        {count_named: col(count_named), named: try_divide("_sum", count_named)},
    )


def to_partial_columns(measures: Measures) -> dict[str, Column]:
    """Return the columns that turn each row into a single-row partial aggregate."""
    return {name: measure.value for name, measure in measures.items()}


def measures_for_partials(measures: Measures) -> Measures:
    """Adapt the measures to rows that already hold partial aggregates in columns named after each measure."""
    return {
        name: Measure(col(name), measure.merge) for name, measure in measures.items()
    }


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Aggregate to one row per key, with a column for each measure."""
    return df.groupBy(*keys).agg(
        *(
            measure.merge(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )


def merge_partials(
    partials_df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Merge partial aggregates, stored in one column per measure, into one row per key."""
    return aggregate(partials_df, keys, measures_for_partials(measures))
