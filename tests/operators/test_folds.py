from itertools import accumulate
from operator import add

import pytest

from millrace.operators.folds import rolling_fold
from tests.support.events import get_physical_plan, table
from tests.support.results import assert_rows
from tests.support.work import measure_task_metrics

VALUES = [float(seq * seq % 17) for seq in range(330)]
KEYS = [None if seq % 11 else "cold" for seq in range(330)]


def _average(last, new):
    return (last + new) / 2


def _run_fold(spark, combine, **options):
    df = table(
        spark,
        "seq INT, key STRING, value DOUBLE",
        zip(range(330), KEYS, VALUES, strict=True),
    )
    return rolling_fold(
        df, ["key"], ["seq"], "value", combine, result="folded", **options
    ).select("seq", "folded")


@pytest.mark.parametrize(
    ("combine", "settings"),
    [
        (_average, {}),
        (_average, {"run_rows": 75}),
        (lambda last, new: (31 * last + new) % 1_000_003, {"run_rows": 50}),
        (add, {"run_rows": 4, "associative": True}),
    ],
    ids=["one run", "forgetful", "never forgets", "associative"],
)
def test_chunked_fold_matches_sequential_fold_without_python_udfs(
    spark, combine, settings
):
    expected = []
    for key in set(KEYS):
        key_seqs = [seq for seq in range(330) if KEYS[seq] == key]
        expected += zip(
            key_seqs,
            accumulate((VALUES[seq] for seq in key_seqs), combine),
            strict=True,
        )
    folded_df = _run_fold(spark, combine, **settings)
    assert_rows(folded_df, expected)
    assert "Python" not in get_physical_plan(
        folded_df
    ) and "Arrow" not in get_physical_plan(folded_df)


def test_associative_fold_shuffle_size_does_not_grow_with_chunk_count(spark):
    few_chunks_metrics, many_chunks_metrics = (
        measure_task_metrics(
            spark,
            lambda chunk_size=run_rows: _run_fold(
                spark, add, associative=True, run_rows=chunk_size
            ).collect(),
        )
        for run_rows in (150, 10)
    )
    assert many_chunks_metrics.rows_shuffled < 1.2 * few_chunks_metrics.rows_shuffled
