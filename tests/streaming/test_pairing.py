"""Tests that pairing two streams avoids redundant I/O and shuffles while writing every pair exactly once."""

import pytest

from millrace.operators.blocks import MIN_BLOCK_ROWS_CONF
from millrace.plans.trips.matching import pairing_state_audit, ride_fare_pairing
from millrace.streaming.job import Run
from tests.support.deliveries import simulate_lost_commit
from tests.support.results import assert_rows, to_sorted_tuples
from tests.support.work import measure_task_metrics


def _run_pairing(feeds, **settings):
    return ride_fare_pairing(
        feeds.spark, str(feeds.landing), Run(str(feeds.output), **settings)
    )


def _read_pending_rows(feeds):
    return pairing_state_audit(feeds.spark, f"{feeds.output}/checkpoint").select(
        "ride_id", "waiting_feed", "seq"
    )


def _send_trips(feeds, count: int) -> None:
    feeds.send(
        "taxi_rides",
        "seq ride_id is_start",
        *((2 * ride_id, ride_id, True) for ride_id in range(count)),
    )
    feeds.send(
        "taxi_fares",
        "seq ride_id",
        *((2 * ride_id + 1, ride_id) for ride_id in range(count)),
    )


@pytest.mark.parametrize("keep_open", [False, True])
def test_backfill_writes_pairs_once_without_rereading_them(spark, feeds, keep_open):
    _send_trips(feeds, 1000)
    metrics = measure_task_metrics(
        spark, lambda: _run_pairing(feeds, keep_open=keep_open)
    )
    assert metrics.rows_read < 2100 and metrics.rows_written < 1100
    assert _run_pairing(feeds).count() == 1000


def test_replayed_first_micro_batch_preserves_pairs_with_duplicate_keys_and_nulls(
    feeds,
):
    feeds.send(
        "taxi_rides",
        "seq ride_id is_start",
        (1, 1, True),
        (2, 1, True),
        (5, 1, True),
        (6, 2, True),
    )
    feeds.send("taxi_fares", "seq ride_id tip", (3, 1, None), (4, 1, 2.0), (6, 3, None))
    _run_pairing(feeds, keep_open=True)
    simulate_lost_commit(feeds.output)
    assert_rows(
        _run_pairing(feeds, keep_open=True).select("ride_seq", "fare_seq", "tip"),
        [(2, 3, None), (5, 4, 2.0)],
    )
    assert_rows(_read_pending_rows(feeds), [(2, "ride", 6), (3, "fare", 6)])
    feeds.send("taxi_fares", "seq ride_id", (7, 2))
    assert_rows(
        _run_pairing(feeds).select("ride_seq", "fare_seq"), [(2, 3), (5, 4), (6, 7)]
    )


def test_rejects_pairs_table_from_another_checkpoint_before_overwriting(feeds):
    _send_trips(feeds, 2)
    _run_pairing(feeds)
    original_rows = to_sorted_tuples(feeds.side_table("pairs").select("ride_id"))
    feeds.send("taxi_rides", "seq ride_id is_start", (10, 7, True))
    feeds.send("taxi_fares", "seq ride_id", (11, 7))
    with pytest.raises(ValueError, match="another checkpoint"):
        _run_pairing(feeds, checkpoint=f"{feeds.output}/other")
    assert_rows(feeds.side_table("pairs").select("ride_id"), original_rows)


def test_finds_pending_rows_without_reshuffling_paired_rides(spark, feeds):
    _send_trips(feeds, 1000)
    feeds.send("taxi_rides", "seq ride_id is_start", (2000, 1000, True))
    assert (
        measure_task_metrics(
            spark, lambda: _run_pairing(feeds, keep_open=True)
        ).rows_shuffled
        < 2100
    )
    assert_rows(_read_pending_rows(feeds), [(1000, "ride", 2000)])


def test_backfill_and_audit_do_not_trigger_count_actions(spark, feeds, monkeypatch):
    counts = []
    original_count = type(spark.range(0)).count
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda df: counts.append(original_count(df)) or counts[-1],
    )
    _send_trips(feeds, 10)
    _run_pairing(feeds, keep_open=True)
    assert_rows(_read_pending_rows(feeds), [])
    assert not counts


@pytest.mark.parametrize("is_paid", [False, True])
def test_only_last_block_of_hot_key_determines_pending_state(feeds, is_paid):
    feeds.spark.conf.set(MIN_BLOCK_ROWS_CONF, 10)
    feeds.send(
        "taxi_rides",
        "seq ride_id is_start",
        *((seq, 1, True) for seq in range(400)),
        (402, 2, True),
    )
    feeds.send("taxi_fares", "seq ride_id", (400, 1 if is_paid else 3), (402, 2))
    pairs = _run_pairing(feeds, keep_open=True).select("ride_seq", "fare_seq")
    assert_rows(pairs, [(399, 400), (402, 402)] if is_paid else [(402, 402)])
    assert_rows(
        _read_pending_rows(feeds),
        [] if is_paid else [(1, "ride", 399), (3, "fare", 400)],
    )


def test_audit_handles_empty_input_and_one_idle_stream(feeds):
    _run_pairing(feeds, keep_open=True)
    assert_rows(_read_pending_rows(feeds), [])
    feeds.send(
        "taxi_rides",
        "seq ride_id is_start",
        (1, 1, True),
        (2, 1, True),
        (3, None, True),
    )
    assert_rows(_run_pairing(feeds, keep_open=True), [])
    assert_rows(_read_pending_rows(feeds), [(1, "ride", 2), (None, "ride", 3)])
