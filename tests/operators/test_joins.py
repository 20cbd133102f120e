from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from millrace.operators.joins import (
    as_of_join,
    drop_blocked,
    interval_join,
    pair_one_to_one,
    session_join,
    window_join,
)
from millrace.operators.skew import broadcast_if_small, tiled_join
from millrace.operators.unions import connect
from millrace.operators.windows import START, sliding, tumbling
from tests.support.events import events, select_in_seconds, get_physical_plan, table
from tests.support.results import assert_rows


def _select_pair_times(pairs_df, *extra_columns):
    return select_in_seconds(pairs_df, "left.time", "right.time", *extra_columns)


def test_window_join_matches_equal_non_null_keys(spark):
    left_df = events(spark, [1, 2, 2, 3, 11], keys=["a", "a", "b", None, "a"])
    right_df = events(spark, [3, 4.5, 5, 6], keys=["a", "a", "c", None])
    pairs_df = window_join(left_df, right_df, ["key"], tumbling("time", "10 seconds"))
    assert_rows(
        _select_pair_times(pairs_df, "result_time"), product([1, 2], [3, 4.5], [9.999])
    )


def test_window_join_emits_pair_once_per_shared_window(spark):
    left_df = events(spark, [11])
    right_df = events(spark, [11, 16])
    pairs_df = window_join(
        left_df, right_df, ["key"], sliding("time", "10 seconds", "5 seconds")
    )
    assert_rows(
        _select_pair_times(pairs_df, START), [(11, 11, 5), (11, 11, 10), (11, 16, 10)]
    )


def test_session_join_extends_sessions_from_either_side_and_drops_one_sided_sessions(
    spark,
):
    pairs_df = session_join(
        events(spark, [0, 8, 30]), events(spark, [4, 50]), ["key"], "time", "5 seconds"
    )
    assert_rows(
        _select_pair_times(pairs_df, "session_start", "session_end"),
        [(0, 4, 0, 13), (8, 4, 0, 13)],
    )


@pytest.mark.parametrize(
    ("lower", "upper", "matches"),
    [(True, True, [3, 6]), (False, True, [6]), (False, False, [])],
)
def test_interval_join_inclusive_and_exclusive_bounds(spark, lower, upper, matches):
    left_df = events(spark, [5, None])
    right_df = events(spark, [2, 3, 6, 7, None])
    bound_options = {"include_lower": lower, "include_upper": upper}
    pairs_df = interval_join(
        left_df, right_df, ["key"], "time", "-2 seconds", "1 second", **bound_options
    )
    assert_rows(
        _select_pair_times(pairs_df, "result_time"),
        [(5, time, max(5, time)) for time in matches],
    )


def test_interval_join_allows_equal_bounds_and_rejects_inverted_bounds(spark):
    df = events(spark, [1, 2, 3])
    assert_rows(
        _select_pair_times(
            interval_join(df, df, ["key"], "time", "2 seconds", "2 seconds")
        ),
        [(1, 3)],
    )
    with pytest.raises(ValueError, match="lower bound"):
        interval_join(df, df, ["key"], "time", "2 seconds", "1 second")


def test_as_of_join_attaches_full_latest_version_at_or_before_event_time(spark):
    versions_df = events(
        spark,
        [10, 10, 20, None, 0],
        values=[1, 2, None, 4, 5],
        keys=["k", "k", "k", "k", None],
    )
    events_df = events(spark, [9, 10, 25, None, 25], keys=["k", "k", "k", "k", None])
    joined_df = as_of_join(
        events_df, versions_df.union(versions_df), ["key"], "time", "seq"
    )
    assert_rows(
        select_in_seconds(joined_df, "seq", "version.seq", "version.value"),
        [(0, None, None), (1, 1, 2), (2, 2, None), (3, None, None), (4, None, None)],
    )


def test_one_to_one_pairing_matches_sequential_reference_for_all_short_sequences(spark):
    sequences = [
        "".join(sides)
        for length in range(1, 8)
        for sides in product("ab", repeat=length)
    ]
    sequences += ["ab" * 400 + "bab" + "ba" * 400]
    expected = []
    for sequence in sequences:
        pending_seq = None
        for seq, side in enumerate(sequence):
            if pending_seq is not None and sequence[pending_seq] != side:
                expected.append(
                    (sequence, seq, pending_seq)
                    if side == "a"
                    else (sequence, pending_seq, seq)
                )
                pending_seq = None
            else:
                pending_seq = seq

    rows = [
        (sequence, seq, side)
        for sequence in sequences
        for seq, side in enumerate(sequence)
    ]
    df = table(spark, "key STRING, seq INT, side STRING", rows)
    connected_df = connect(
        ["key", "seq"], a=df.filter("side = 'a'"), b=df.filter("side = 'b'")
    )
    pairs_df = pair_one_to_one(connected_df, ["key"], "seq", "a", "b").filter("is_pair")
    assert_rows(select_in_seconds(pairs_df, "key", "a.seq", "b.seq"), expected)


def test_drop_blocked_only_drops_rows_after_control_event(spark):
    df = table(
        spark,
        "seq INT, word STRING",
        [(1, "x"), (5, "x"), (6, "x"), (7, "X"), (8, None)],
    )
    controls_df = table(spark, "seq INT, word STRING", [(5, "x"), (9, "x"), (0, None)])
    assert_rows(
        drop_blocked(df, controls_df, ["word"], "seq"),
        [(1, "x"), (5, "x"), (7, "X"), (8, None)],
    )


def test_tiled_join_returns_all_matches_and_spreads_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    left_df = session.range(620).selectExpr("greatest(id, 599) AS key", "id AS l")
    right_df = session.range(640).selectExpr("greatest(id, 599) AS key", "id AS r")
    pairs_df = (
        tiled_join(left_df, right_df, ["key"], tile_rows=50)
        .withColumn("task", spark_partition_id())
        .cache()
    )
    assert (
        pairs_df.count()
        == pairs_df.select("l", "r").distinct().count()
        == 600 * 600 + 20
    )
    assert (
        pairs_df.groupBy("task").count().agg(F.max("count")).first()[0] < 600 * 600 / 4
    )
    pairs_df.unpersist()


def test_broadcasts_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(10)
    lookup_df = session.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, max_bytes=100), "id")
    )
