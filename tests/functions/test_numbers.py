import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from millrace.functions.numbers import (
    to_cents,
    to_cents_or_null,
    floor_div,
    nan_as_null,
)
from tests.support.awkward_tables import INF, NAN
from tests.support.events import table


def test_to_cents_rounds_half_away_from_zero_and_handles_null_and_non_finite_amounts(
    spark,
):
    amounts_df = table(
        spark,
        "amount DOUBLE",
        [(0.125,), (-0.125,), (1.005,), (None,), (NAN,), (-INF,), (INF,)],
    )
    converted = amounts_df.select(
        to_cents("amount"), to_cents_or_null("amount")
    ).collect()
    assert converted == [(13, 13), (-13, -13), (100, 100), *[(0, None)] * 4]


@pytest.mark.parametrize("amount", [1e17, -1.7e308])
def test_to_cents_raises_on_overflow(spark, amount):
    with pytest.raises(SparkRuntimeException, match="too large"):
        table(spark, "amount DOUBLE", [(amount,), (1.0,)]).select(
            to_cents("amount")
        ).collect()


def test_nan_as_null_excludes_nan_but_not_infinity_from_threshold_filter(spark):
    amounts_df = table(spark, "amount DOUBLE", [(NAN,), (INF,), (None,), (1.0,)])
    assert amounts_df.filter(nan_as_null("amount") > 500).collect() == [(INF,)]


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    values = [-7, -6, -1, 0, 5, 2**63 - 1, 2**53 + 1]
    quotients_df = table(spark, "n BIGINT", [(value,) for value in values]).select(
        floor_div(col("n"), 3)
    )
    assert [row[0] for row in quotients_df.collect()] == [
        value // 3 for value in values
    ]
