"""Tests for the stream-stream join's state key layout and its handling of duplicates, nulls and skew."""

import re

from millrace.plans.rides.activity import taxi_turnarounds
from millrace.streaming.job import StreamJob
from tests.support.results import assert_rows

COLUMNS = "ride_id is_start taxi_id event_time"


def test_state_key_orders_time_slot_before_taxi_id(feeds, monkeypatch):
    queries, original_start = [], StreamJob._start
    monkeypatch.setattr(
        StreamJob,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    feeds.send("taxi_rides", COLUMNS, (1, False, 1, 100), (2, True, 1, 200))
    assert_rows(feeds.run(taxi_turnarounds), [(1, 2, 1, 100, 200)])
    plan = queries[0]._jsq.explainInternal(False)
    assert re.search(
        r"StreamingSymmetricHashJoin \[_tile#\d+, _slot#\d+L, taxi_id#\d+L\]", plan
    )


def test_duplicate_events_each_match_and_null_taxi_id_or_time_never_matches(feeds):
    feeds.send(
        "taxi_rides",
        COLUMNS,
        (1, False, 1, 100),
        (1, False, 1, 100),
        (2, False, None, 100),
    )
    feeds.send("taxi_rides", "ride_id is_start taxi_id", (3, False, 1), (4, True, 1))
    assert_rows(feeds.run(taxi_turnarounds), [])
    starts = [
        (5, 1, 700),
        (6, 1, 701),
        (7, 1, 100),
        (1, 1, 200),
        (8, None, 200),
        (None, 1, 200),
    ]
    feeds.send(
        "taxi_rides",
        COLUMNS,
        *((ride_id, True, taxi_id, time) for ride_id, taxi_id, time in starts)
    )
    assert_rows(feeds.run(taxi_turnarounds), [(1, 6, 1, 100, 700), (2, 6, 1, 100, 700)])


def test_skewed_and_unskewed_rows_join_exactly_once_across_runs(feeds):
    for first_ride_id, count in ((0, 2), (100, 70), (300, 2)):
        ride_ids = range(first_ride_id, first_ride_id + 2 * count)
        feeds.send(
            "taxi_rides",
            COLUMNS,
            *(
                (ride_id, ride_id % 2 == 1, 1, 590 + 20 * (ride_id % 2))
                for ride_id in ride_ids
            )
        )
        pairs = feeds.run(taxi_turnarounds)
    assert pairs.count() == pairs.distinct().count() == 74**2
