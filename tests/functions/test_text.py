import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode

from millrace.functions.text import float_text, words
from tests.support.brute_force import shortest_float_text
from tests.support.events import table


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (" a  b  ", ["", "a", "", "b"]),
        ("", [""]),
        ("   ", []),
        (None, []),
        ("a\tb\u00a0c \n", ["a\tb\u00a0c", "\n"]),
    ],
)
def test_words_splits_on_spaces_only(spark, line, expected):
    words_df = table(spark, "line STRING", [(line,)]).select(explode(words("line")))
    assert [row[0] for row in words_df.collect()] == expected


def test_float_text_formats_shortest_decimal_representation(spark):
    random_floats = (
        np.random.default_rng(0)
        .integers(0, 2**32, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    powers = [2.0**exponent for exponent in range(-126, 128)] + [
        10.0**exponent for exponent in range(-37, 39)
    ]
    special_values = [0.0, -0.0, 9999999.0, 0.000999999, np.inf, -np.inf, np.nan]
    values = np.concatenate(
        [random_floats[np.isfinite(random_floats)], np.float32(powers + special_values)]
    )
    formatted = (
        spark.createDataFrame(pa.table({"x": values}))
        .select(float_text(col("x")))
        .toArrow()[0]
        .to_pylist()
    )
    assert formatted == [shortest_float_text(float(value)) for value in values]
