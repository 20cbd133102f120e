"""Word tokenization and float formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    flatten,
    get,
    lit,
    rtrim,
    split,
    transform,
    when,
)

from millrace.functions.numbers import is_finite

_FLOAT_DIGITS = 9
# Float spacing above a power of two is twice that below it, so its shortest representation may require rounding up.
_QUARTER_ULP_FACTOR = 1 + 2.0**-25


def words(line_col: str) -> Column:
    """Split a line into words at every space (U+0020 only).

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty line yields one empty token. A
    null line or a line of only spaces yields null, which explodes to no rows.
    """
    trimmed = rtrim(line_col)
    return when((trimmed != "") | (col(line_col) == ""), split(trimmed, " "))


def float_text(value: Column) -> Column:
    """Format a 32-bit float as the shortest decimal that round-trips: ``5.0``, ``-73.9876``, ``1.5E-4``, ``NaN``.

    A string cast is enough for plain notation. In scientific notation some JVMs print extra digits, so those rare
    values are formatted at increasing precision and the first result that round-trips is used.
    """
    as_double = value.cast("double")
    is_plain = (
        (as_double == 0)
        | ~is_finite(as_double)
        | ((F.abs(as_double) >= 1e-3) & (F.abs(as_double) < 1e7))
    )
    patterns = split(
        lit(" ".join(f"0.{'0' * decimals}E0" for decimals in range(1, _FLOAT_DIGITS))),
        " ",
    )

    def format_candidates(pattern: Column) -> Column:
        return array(
            *(
                call_function("format_number", x, pattern)
                for x in (as_double, as_double * _QUARTER_ULP_FACTOR)
            )
        )

    matches = F.filter(
        flatten(transform(patterns, format_candidates)),
        lambda text: text.cast("float") == value,
    )
    return when(is_plain, value.cast("string")).when(~is_plain, get(matches, 0))
