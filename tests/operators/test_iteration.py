import numpy as np

from millrace.operators.iteration import iterate
from tests.support.events import get_physical_plan, table
from tests.support.results import assert_rows


def _count_down(df, every_pass):
    return iterate(
        df, ["n"], lambda n: {"n": n - 1}, lambda n: n > 0, every_pass=every_pass
    )


def test_first_iteration_always_runs(spark):
    df = table(spark, "name STRING, n INT", [("three", 3), (None, 0)])
    assert_rows(
        _count_down(df, True),
        [("three", 2, 1), ("three", 1, 2), ("three", 0, 3), (None, -1, 1)],
    )
    assert_rows(_count_down(df, False), [("three", 0, 3), (None, -1, 1)])


def test_runs_without_iteration_limit_or_shuffle(spark):
    result_df = _count_down(
        table(spark, "id BIGINT, n BIGINT", [(2**62 + 1, 32_767), (None, 1)]), False
    )
    assert_rows(result_df, [(2**62 + 1, 0, 32_767), (None, 0, 1)])
    assert "Exchange" not in get_physical_plan(result_df)


def test_supports_multiple_loop_variables(spark):
    def collatz(n, peak):
        next_n = np.where(n % 2 == 0, n // 2, 3 * n + 1)
        return {"n": next_n, "peak": np.maximum(peak, next_n)}

    df = table(spark, "n BIGINT, peak BIGINT", [(27, 0), (6, 0)])
    result_df = iterate(
        df, ["n", "peak"], collatz, lambda n, peak: n != 1, every_pass=False
    )
    assert_rows(result_df, [(1, 9232, 111), (1, 16, 8)])
