"""Hand-computed test cases for boundary values that the generated tables don't hit exactly."""

import pytest

from millrace.plans.catalog import discover_jobs
from tests.support.awkward_tables import SECOND, write_input
from tests.support.expectations import assert_job_result
from tests.support.results import assert_rows

ONE_MICROSECOND = 0.000001


@pytest.fixture
def store(tmp_path):
    def write_table(table: str, columns: str, rows: list[tuple]) -> None:
        """Write an input table. ``seq`` (arrival order) defaults to the row index. Times are in seconds."""
        records = [
            {"seq": seq, **dict(zip(columns.split(), row, strict=True))}
            for seq, row in enumerate(rows)
        ]
        time_cols = [
            name for name in columns.split() if name.endswith(("_at", "_time"))
        ]
        write_input(
            tmp_path,
            table,
            (
                row | {name: round(row[name] * SECOND) for name in time_cols}
                for row in records
            ),
        )

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *columns: str):
        """Run a job, check the result against its reference SQL, and return the selected columns."""
        result = discover_jobs()[name](spark, str(tmp_path)).toArrow()
        assert_job_result(name, result, tmp_path)
        return result.select(columns)

    return run_job


def test_backfill_alert_requires_gap_under_one_minute_and_joins_profile_with_equal_timestamp(
    store, run
):
    transactions = [
        (1, 0, 0.5),
        (1, 60, 600.0),
        (2, 0, 0.5),
        (2, 60 - ONE_MICROSECOND, 600.0),
        (2, 60 - ONE_MICROSECOND, 600.0),
    ]
    store("card_transactions", "account_id event_time amount", transactions)
    store(
        "account_profiles",
        "account_id event_time tier",
        [(2, 0, "basic"), (2, 60 - ONE_MICROSECOND, "plus"), (2, 60, "gold")],
    )
    assert_rows(run("fraud_backfill", "seq", "tier"), [(3, "plus")])


def test_each_small_transaction_resets_one_minute_timer(store, run):
    store(
        "card_transactions",
        "account_id arrived_at amount",
        [(1, 0, 0.5), (1, 50, 0.5), (1, 70, 600.0)],
    )
    assert_rows(run("fraud_alerts", "seq", "small_seq"), [(2, 1)])


def test_ride_times_out_only_strictly_after_deadline(store, run):
    starts = [(ride_id, True, 0) for ride_id in (1, 2, 3)]
    ends = [
        (9, False, 7260),
        (1, False, 1800),
        (2, False, 1800 + ONE_MICROSECOND),
        (9, False, 7260 + ONE_MICROSECOND),
        (3, False, 60),
    ]
    end_before_start = [(4, False, 1801), (4, True, 0)]
    store("taxi_rides", "ride_id is_start event_time", starts + ends + end_before_start)
    assert_rows(
        run("long_ride_alerts", "ride_id", "reason"),
        [(2, "too_long"), (3, "timeout"), (4, "too_long")],
    )


def test_matching_fare_must_arrive_strictly_before_deadline(store, run):
    store(
        "taxi_rides",
        "seq ride_id is_start arrived_at",
        [(1, 1, True, 0), (2, 2, True, 0)],
    )
    store(
        "taxi_fares",
        "seq ride_id arrived_at",
        [(3, 1, 300 - ONE_MICROSECOND), (4, 2, 300)],
    )
    assert_rows(
        run("unmatched_ride_timeouts", "ride_id", "expired_at"), [(2, 300 * SECOND)]
    )


def test_replay_end_time_is_exclusive_regardless_of_arrival_order(store, run):
    noon_on_leap_day = 1_709_208_000
    store(
        "taxi_fares", "start_time", [(noon_on_leap_day,), (noon_on_leap_day - 1,), (0,)]
    )
    assert_rows(run("fares_time_bounded", "seq"), [(1,), (2,)])


def test_tip_model_is_undefined_while_all_fares_are_equal(store, run):
    fares = [(0, 1.0, 11.0), (10, 3.0, 13.0), (3600, 4.0, 24.0), (7200, 7.0, 37.0)]
    store(
        "taxi_fares",
        "payment_type arrived_at tip total_fare",
        [("CARD", *fare) for fare in fares],
    )
    model_versions = run("tip_model_updates", "train_cnt", "slope", "prior_error")
    assert_rows(model_versions, [(2, None, None), (3, 0.2, None), (4, 27 / 110, 1.0)])
