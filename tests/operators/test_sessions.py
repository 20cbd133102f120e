import random

import pytest
from pyspark.sql.functions import col, session_window

from millrace.operators.late_sessions import aggregate_sessions_with_lateness
from millrace.operators.measures import min_measure, row_count
from millrace.operators.sessions import SESSION_BOUNDS, aggregate_sessions
from millrace.operators.watermarks import with_watermark
from tests.support.brute_force import replay_late_sessions
from tests.support.events import events, select_in_seconds
from tests.support.results import assert_rows, to_sorted_tuples


def _sessions(df, gap):
    return select_in_seconds(
        aggregate_sessions(df, ["key"], "time", gap, {"n": row_count()}),
        *SESSION_BOUNDS,
        "n",
    )


def _run_late_sessions(df, gap: int, delay: int, lateness: int):
    watermarked_df = with_watermark(df, "time", "seq", f"{delay} seconds")
    measures = {"first_seq": min_measure("seq"), "n": row_count()}
    durations = f"{gap} seconds", f"{lateness} seconds"
    sessions_df = aggregate_sessions_with_lateness(
        watermarked_df, ["key"], "time", "seq", *durations, measures
    )
    return select_in_seconds(
        sessions_df, "first_seq", "key", *SESSION_BOUNDS, "n", "bridge_cnt"
    )


def test_events_exactly_one_gap_apart_share_a_session(spark):
    assert_rows(
        _sessions(events(spark, [1, 2, 3.000001, None]), "1 second"),
        [(1, 3, 2), (3.000001, 4.000001, 1)],
    )


def test_long_dynamic_gap_keeps_session_open_past_later_short_gaps(spark):
    df = events(spark, [0, 1, 9, 20, 30, 40], values=[10, 1, 3, 0, -1, None])
    assert_rows(_sessions(df, col("value") * 1_000_000), [(0, 12, 3), (20, 20, 1)])


def test_sessions_match_builtin_session_window(spark):
    rng = random.Random(3)
    df = events(
        spark,
        rng.choices(range(-400, 400), k=400),
        keys=rng.choices(["a", "b", None], k=400),
    )
    expected_df = df.groupBy("key", session_window("time", "7 seconds")).count()
    assert_rows(
        _sessions(df, "7 seconds"),
        to_sorted_tuples(select_in_seconds(expected_df, "session_window.*", "count")),
    )


def test_late_row_merges_two_sessions_unless_one_has_expired(spark):
    assert_rows(
        _run_late_sessions(events(spark, [0, 15, 8]), 10, 0, 30),
        [(0, "k", 0, 25, 3, 1)],
    )
    assert_rows(
        _run_late_sessions(events(spark, [0, 15, 8]), 10, 0, 5),
        [(0, "k", 0, 10, 1, 0), (1, "k", 8, 25, 2, 0)],
    )


def test_very_late_rows_can_extend_open_session_backwards(spark):
    df = events(spark, [100, 110, 120, 80, 90, 80, 69])
    assert_rows(_run_late_sessions(df, 10, 0, 0), [(0, "k", 80, 130, 5, 0)])


@pytest.mark.parametrize(
    ("gap", "delay", "lateness"), [(4, 1, 12), (6, 0, 0), (9, 2, 3)]
)
def test_sessions_with_allowed_lateness_match_brute_force_replay(
    spark, gap, delay, lateness
):
    rng = random.Random(gap)
    times = [
        seq // 2 - rng.choice([0, 0, rng.randrange(12), rng.randrange(60)])
        for seq in range(3000)
    ]
    keys = rng.choices(["hot", "a", "b", "c", None], [6, 3, 1, 1, 1], k=3000)
    expected = replay_late_sessions(
        zip(range(3000), keys, times, strict=True), gap, delay, lateness
    )
    assert sum(session.rows for session in expected) < 3000
    assert_rows(
        _run_late_sessions(events(spark, times, keys=keys), gap, delay, lateness),
        expected,
    )
