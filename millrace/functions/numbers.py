"""Guards for non-finite floating-point input, and exact monetary arithmetic.

Spark orders NaN above every number, so a plain ``amount > 500`` is true for NaN. These helpers treat it as unknown.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    lit,
    nanvl,
    pmod,
    raise_error,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null so that no comparison with it is true."""
    return nanvl(value, lit(None))


def to_cents_or_null(amount_col: str) -> Column:
    """Convert to cents, rounding half away from zero. Null if null or non-finite; raises on 64-bit overflow."""
    amount = col(amount_col).cast("double")
    overflow = raise_error(
        format_string(
            f"The {amount_col} %s is too large to be counted in cents", amount
        )
    )
    return when(
        F.abs(amount * 100) < 2.0**63, F.round(amount * 100).cast("long")
    ).when(is_finite(amount), overflow)


def to_cents(amount_col: str) -> Column:
    """Convert to cents, treating null and non-finite amounts as 0. Integer sums are independent of row order."""
    return coalesce(to_cents_or_null(amount_col), lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division. Unlike ``floor(value / divisor)``, this is exact for all 64-bit values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
