from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.operators.blocks import MIN_BLOCK_ROWS_CONF, TASK, BlockPartitioner
from millrace.operators.measures import (
    first_row,
    max_measure,
    max_by_row,
    last_row,
    row_count,
    total,
)
from millrace.operators.rolling import first_per_key, running
from millrace.session import get_shuffle_partitions
from tests.support.events import events, get_physical_plan, table
from tests.support.results import assert_rows

skewed_keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
keyed_values = st.lists(st.tuples(skewed_keys, st.integers(-9, 9)), max_size=60)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(rows=keyed_values, partitions=st.integers(1, 4))
def test_running_totals_match_sequential_reference_for_any_partitioning(
    spark, rows, partitions
):
    totals, expected = defaultdict(int), []
    for seq, (key, value) in enumerate(rows):
        totals[key] += value
        expected.append((seq, totals[key]))
    df = table(
        spark,
        "seq INT, key STRING, value INT",
        [(seq, *row) for seq, row in enumerate(rows)],
    )
    result_df = running(
        df.repartition(partitions), ["key"], ["seq"], {"sum": total("value")}
    )
    assert_rows(result_df.select("seq", "sum"), expected)


def test_first_row_and_max_by_row_return_fields_of_selected_row(spark):
    df = table(
        spark, "seq INT, label STRING, n INT", [(0, None, 1), (1, "y", 5), (2, "z", 5)]
    )
    measures = {
        "first": first_row("seq", "label"),
        "largest": max_by_row("n", "seq", "label"),
    }
    result_df = running(df, [], ["seq"], measures).select(
        "seq", "first.label", col("largest.label").alias("largest")
    )
    assert_rows(result_df, [(0, None, None), (1, None, "y"), (2, None, "y")])


def test_exclusive_scan_resumes_from_initial_state(spark):
    df = events(spark, range(4), values=[10, 20, 30, 40], keys=["a", None, "a", "b"])
    initial_state_df = table(
        spark,
        "key STRING, previous STRUCT<seq BIGINT, value BIGINT>",
        [("a", (-2, 1)), (None, (-1, 2))],
    )
    result_df = running(
        df,
        ["key"],
        ["seq"],
        {"previous": last_row("seq", "value")},
        start=initial_state_df,
        exclusive=True,
    )
    assert_rows(
        result_df.select("seq", "previous.value"), [(0, 1), (1, 2), (2, 10), (3, None)]
    )


def test_chained_scan_can_reference_earlier_scan_results(spark):
    values = [3, -5, 4, 4, -9, 1, 8, -2, -2, 7, -6, 5]
    df = events(spark, range(12), values)
    result_df = BlockPartitioner.sample(df, ["key"], ["seq"]).running(
        df, {"sum": total("value")}, {"peak": max_measure("sum")}
    )
    assert_rows(
        result_df.select("seq", "peak"), enumerate(accumulate(accumulate(values), max))
    )


@pytest.mark.parametrize("order", [["id"], ["tied", "id"]])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_hot_key_is_spread_evenly_across_tasks(spark, keys, order):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = session.range(200_000).selectExpr(
        "id * id AS id", "if(id % 4 = 0, id, -1) AS key", "0 AS tied"
    )
    partitioner = BlockPartitioner.sample(df, keys, order)
    rows_per_task = [
        row["count"]
        for row in partitioner.distribute(partitioner.assign(df))
        .groupBy(TASK)
        .count()
        .collect()
    ]
    assert len(rows_per_task) == 16 and max(rows_per_task) < 1.5 * 200_000 / 16


def test_input_below_min_block_size_still_uses_all_tasks(spark):
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_CONF, 100_000)
    partitioner = BlockPartitioner.sample(session.range(50_000), ["id"], ["id"])
    assert not partitioner.cuts and partitioner.tasks == get_shuffle_partitions(session)


def test_scan_without_hot_key_uses_single_shuffle(spark):
    df = spark.range(10_000).selectExpr("id", "id DIV 10 AS key")
    assert (
        get_physical_plan(running(df, ["key"], ["id"], {"n": row_count()})).count(
            "Exchange"
        )
        == 1
    )


def test_scan_uses_no_joins_or_python_udfs(spark):
    plan = get_physical_plan(
        running(events(spark, range(50)), ["key"], ["seq"], {"n": row_count()})
    )
    assert "Join" not in plan and "Python" not in plan and "Arrow" not in plan


def test_first_per_key_keeps_entire_first_row(spark):
    df = events(
        spark, [9, 1, 5, 0], values=[None, 2, 3, 4], keys=["a", "a", None, None]
    )
    deduplicated_df = first_per_key(df.repartition(3), ["key"], "seq")
    assert_rows(
        first_per_key(deduplicated_df, ["key"], "seq").select("key", "seq", "value"),
        [("a", 0, None), (None, 2, 3)],
    )
