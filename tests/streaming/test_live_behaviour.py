"""Tests for streaming jobs on unbounded input: emission timing, late data handling and rejected input."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.cards.customers import enrich_transaction_stream
from millrace.plans.cards.fraud import fraud_alerts
from millrace.plans.cards.lateness import late_updates_upsert, session_revision_log
from millrace.plans.cards.ledger import account_ledger_handover
from millrace.plans.cards.rules import keyed_rule_hits
from millrace.plans.cards.spending import window_session, window_sliding
from millrace.plans.fares.bookings import booking_channel_revenue
from millrace.plans.fares.interim_reports import fire_early
from millrace.plans.fares.revenue import driver_totals_upsert
from millrace.plans.fares.tips import tips_with_late_output, top_tips_per_window
from millrace.plans.messages.words import control_word_filter, window_word_count
from millrace.plans.rides.activity import driver_shift_log, taxi_turnarounds
from millrace.plans.rides.alerts import long_ride_alerts
from millrace.plans.rides.cleansing import dedup_first
from millrace.plans.sensors.alarms import count_on_inactivity, overheat_timers
from millrace.plans.sensors.pairs import sensor_pair_log
from millrace.plans.sensors.presence import sensor_presence
from millrace.plans.trips.discrepancies import ride_fare_discrepancies
from millrace.plans.trips.matching import (
    pairing_state_audit,
    ride_fare_pairing,
    trip_table_merge,
    unmatched_ride_timeouts,
)
from millrace.streaming.job import Run
from millrace.streaming.tables import UpsertTable
from tests.support.awkward_tables import arrow_schema
from tests.support.events import select_in_seconds
from tests.support.results import assert_rows, to_sorted_tuples
from tests.support.side_by_side import scenario


@scenario
def test_top_tips_are_emitted_only_after_window_closes(feeds):
    feeds.send("taxi_fares", "driver_id start_time tip", (1, 10, 2.0), (2, 59, 3.0))
    assert_rows(feeds.run(top_tips_per_window), [])
    feeds.send(
        "taxi_fares",
        "driver_id start_time tip",
        (1, 20, 2.0),
        (3, 60, 1.0),
        (2, 30, 50.0),
    )
    assert_rows(feeds.run(top_tips_per_window), [(60_000, 1, 400)])
    assert_rows(
        feeds.run(top_tips_per_window, keep_open=False),
        [(60_000, 1, 400), (120_000, 3, 100)],
    )


@scenario
def test_fare_behind_watermark_goes_to_side_output_even_if_window_is_open(feeds):
    feeds.send("taxi_fares", "driver_id start_time tip", (1, 10, 2.0), (1, 50, 3.0))
    feeds.run(tips_with_late_output)
    feeds.send("taxi_fares", "driver_id start_time tip", (1, 20, 4.0), (1, 60, 1.0))
    assert_rows(feeds.run(tips_with_late_output), [(1, 59_999, 500)])
    assert feeds.side_table("late_fares").columns == arrow_schema("taxi_fares").names
    assert_rows(feeds.side_table("late_fares").select("seq", "tip"), [(3, 4.0)])


@scenario
def test_late_transaction_updates_total_only_within_allowed_lateness(feeds):
    feeds.send(
        "card_transactions", "account_id event_time amount", (1, 10, 1.0), (2, 664, 1.0)
    )
    feeds.run(late_updates_upsert)
    feeds.send(
        "card_transactions",
        "account_id event_time amount",
        (1, 20, 2.0),
        (2, 665, 1.0),
        (1, 30, 4.0),
    )
    assert_rows(feeds.run(late_updates_upsert), [(1, 0, 2, 300), (2, 660, 2, 200)])
    assert_rows(select_in_seconds(feeds.side_table("dropped")), [(5, 0, 1, 30, 4.0)])


@scenario
def test_ride_times_out_mid_stream_and_is_not_reevaluated(feeds):
    feeds.send(
        "taxi_rides", "ride_id is_start event_time", (1, True, 0), (2, False, 7260)
    )
    assert_rows(feeds.run(long_ride_alerts), [])
    feeds.send("taxi_rides", "ride_id is_start event_time", (3, False, 7261))
    assert_rows(feeds.run(long_ride_alerts), [(1, 0, "timeout")])
    feeds.send(
        "taxi_rides", "ride_id is_start event_time", (1, False, 4000), (1, True, 5)
    )
    assert_rows(feeds.run(long_ride_alerts, keep_open=False), [(1, 0, "timeout")])


@scenario
def test_timeout_fires_after_both_streams_pass_deadline(feeds):
    feeds.send(
        "taxi_rides", "ride_id is_start arrived_at", (1, True, 0), (2, True, 400)
    )
    assert_rows(feeds.run(unmatched_ride_timeouts), [])
    feeds.send("taxi_fares", "ride_id arrived_at", (2, 410))
    assert_rows(feeds.run(unmatched_ride_timeouts), [(1, "ride", 1, 300)])


@scenario
def test_out_of_order_match_before_deadline_retracts_timeout(feeds):
    feeds.send(
        "taxi_rides", "ride_id is_start arrived_at", (1, True, 0), (2, True, 400)
    )
    feeds.send("taxi_fares", "ride_id arrived_at", (2, 410))
    assert_rows(feeds.run(unmatched_ride_timeouts), [(1, "ride", 1, 300)])
    feeds.send("taxi_fares", "ride_id arrived_at", (1, 100))
    assert_rows(feeds.run(unmatched_ride_timeouts, keep_open=False), [])


@scenario
def test_state_audit_needs_only_checkpoint_and_leaves_it_resumable(feeds):
    feeds.send(
        "taxi_rides", "ride_id is_start driver_id", (1, True, 7), (2**62 + 1, True, 8)
    )
    feeds.send("taxi_fares", "ride_id total_fare", (1, 5.0), (1, 6.0))
    feeds.run(ride_fare_pairing)
    checkpoint = feeds.output / "checkpoint"
    checkpoint_files = sorted(checkpoint.rglob("*"))
    moved_landing_dir = feeds.landing.rename(feeds.landing.with_name("elsewhere"))
    pending_df = select_in_seconds(pairing_state_audit(feeds.spark, str(checkpoint)))
    assert_rows(
        pending_df, [(1, "fare", 4, 0, None, 6.0), (2**62 + 1, "ride", 2, 0, 8, None)]
    )
    assert sorted(checkpoint.rglob("*")) == checkpoint_files
    moved_landing_dir.rename(feeds.landing)
    feeds.send("taxi_fares", "ride_id total_fare", (2**62 + 1, 9.0))
    assert [
        pair[:2]
        for pair in to_sorted_tuples(feeds.run(ride_fare_pairing, keep_open=False))
    ] == [(1, 3), (2, 5)]


@scenario
def test_pair_contains_all_ride_and_fare_columns(feeds):
    feeds.send("taxi_fares", "ride_id tolls", (1, 2.5))
    feeds.send("taxi_rides", "ride_id is_start taxi_id", (1, True, 9))
    feeds.run(ride_fare_pairing, keep_open=False)
    pair = feeds.side_table("pairs").first()
    assert (pair.ride.taxi_id, pair.fare.tolls) == (9, 2.5)
    assert list(pair.ride.asDict()) == arrow_schema("taxi_rides").names
    assert list(pair.fare.asDict()) == arrow_schema("taxi_fares").names


@scenario
def test_window_emits_early_results_while_open_and_final_result_on_close(feeds):
    settings = {"size": "1 minute", "every": 2, "max_delay": "5 seconds"}
    feeds.send(
        "taxi_fares",
        "driver_id start_time tip",
        (1, 10, 1.0),
        (1, 20, 1.0),
        (1, 30, 1.0),
    )
    early_row = (1, 0, 1, "early", 2, 200)
    assert_rows(feeds.run(fire_early, **settings), [early_row])
    feeds.send("taxi_fares", "driver_id start_time tip", (2, 65, 1.0), (1, 40, 1.0))
    assert_rows(
        feeds.run(fire_early, **settings), [early_row, (1, 0, 2, "final", 3, 300)]
    )
    assert_rows(feeds.side_table("late_fares").select("seq"), [(5,)])


@scenario
def test_overheat_alarms_are_emitted_mid_stream_with_max_delay(feeds):
    def send_temperatures(*readings):
        feeds.send(
            "sensor_readings",
            "kind event_time reading",
            *(("temperature", *reading) for reading in readings),
        )

    send_temperatures((5, 65.0), (0, 61.0), (18, 70.0))
    assert_rows(feeds.run(overheat_timers, max_delay="10 seconds"), [])
    send_temperatures((31, 20.0), (19, 20.0))
    assert_rows(
        feeds.run(overheat_timers, max_delay="10 seconds"), [(2, None, 20, 3, 70.0)]
    )
    assert_rows(feeds.side_table("late_readings").select("seq"), [(5,)])


@scenario
def test_late_reading_retracts_inactivity_report(feeds):
    feeds.send(
        "sensor_readings", "sensor_id event_time", ("s", 0), ("s", 100), ("s", 300)
    )
    assert_rows(feeds.run(count_on_inactivity), [("s", 60, 1), ("s", 160, 2)])
    feeds.send("sensor_readings", "sensor_id event_time", ("s", 50))
    assert_rows(feeds.run(count_on_inactivity), [("s", 160, 3)])
    feeds.send("sensor_readings", "sensor_id event_time", ("other", 361))
    assert_rows(feeds.run(count_on_inactivity), [("s", 160, 3), ("s", 360, 4)])


@scenario
def test_late_transaction_merges_two_stored_sessions(feeds):
    feeds.send(
        "card_transactions", "account_id event_time amount", (1, 0, 1.0), (1, 1200, 1.0)
    )
    assert_rows(
        feeds.run(window_session), [(1, 0, 600, 1, 100), (1, 1200, 1800, 1, 100)]
    )
    feeds.send("card_transactions", "account_id event_time amount", (1, 600, 1.0))
    assert_rows(feeds.run(window_session), [(1, 0, 1800, 3, 300)])


@scenario
def test_late_profile_updates_affected_transactions(feeds):
    feeds.send(
        "card_transactions", "account_id event_time amount", (1, 10, 1.0), (1, 30, 2.0)
    )
    assert_rows(
        feeds.run(enrich_transaction_stream),
        [(1, 1, 1.0, None, None, None), (2, 1, 2.0, None, None, None)],
    )
    feeds.send("account_profiles", "account_id event_time tier", (1, 20, "gold"))
    assert_rows(
        feeds.run(enrich_transaction_stream),
        [(1, 1, 1.0, None, None, None), (2, 1, 2.0, 3, None, "gold")],
    )


@scenario
def test_word_counts_emit_on_window_close_and_handle_out_of_order_arrival_times(feeds):
    feeds.send("text_lines", "arrived_at line", (1, "a a"), (5, "b"))
    assert_rows(feeds.run(window_word_count), [(0, "a", 2)])
    feeds.send("text_lines", "arrived_at line", (4, "a"))
    assert_rows(feeds.run(window_word_count), [(0, "a", 3)])


@scenario
def test_idle_control_stream_does_not_delay_words_and_late_control_word_retracts_them(
    feeds,
):
    feeds.send("control_words", "seq word", (1, "stop"))
    feeds.send("text_lines", "seq line", (10, "stop go"), (30, "go on"))
    assert_rows(
        feeds.run(control_word_filter), [(10, 1, "go"), (30, 0, "go"), (30, 1, "on")]
    )
    feeds.send("control_words", "seq word", (20, "go"))
    assert_rows(feeds.run(control_word_filter), [(10, 1, "go"), (30, 1, "on")])


@scenario
def test_rows_dropped_by_watermark_are_counted(feeds):
    feeds.send("card_transactions", "account_id event_time amount", (1, 90_000, 1.0))
    feeds.run(window_sliding, max_delay="1 minute")
    feeds.send("card_transactions", "account_id event_time amount", (1, 7200, 1.0))
    assert feeds.run(window_sliding, max_delay="1 minute").count() == 2
    assert_rows(feeds.side_table("expired"), [(2,)])


@scenario
def test_max_delay_bounds_aggregation_state(feeds):
    feeds.send(
        "card_transactions",
        "account_id event_time amount",
        (1, 0, 1.0),
        (1, 90_000, 1.0),
    )
    assert feeds.run(window_sliding, max_delay="1 minute").count() == 4
    assert feeds.state_rows() == 2


@scenario
def test_uses_rocksdb_state_store_without_changing_caller_session_conf(feeds):
    original_conf = feeds.spark.conf.getAll
    feeds.run(window_sliding)
    assert (
        "RocksDBStateStoreProvider"
        in (feeds.output / "checkpoint" / "query" / "offsets" / "0").read_text()
    )
    assert feeds.spark.conf.getAll == original_conf


@scenario
def test_max_delay_bounds_stream_join_state(feeds):
    # Spark's watermark starts at the epoch and treats that instant as late, so these event times start after it.
    rides = [
        (1, False, 1, 1),
        (2, True, 1, 601),
        (3, False, 1, 89_000),
        (4, True, 2, 90_000),
        (5, False, 3, 90_000),
    ]
    feeds.send("taxi_rides", "ride_id is_start taxi_id event_time", *rides)
    assert_rows(feeds.run(taxi_turnarounds, max_delay="1 minute"), [(1, 2, 1, 1, 601)])
    # State retains one start event, replicated to two tiles, and one end event, which spans two time slots.
    assert feeds.state_rows(joinSide="right") == 2
    assert feeds.state_rows(joinSide="left") <= 2


@pytest.mark.parametrize("job", [dedup_first, trip_table_merge])
def test_duplicate_delivery_is_idempotent(feeds, job):
    results = []
    for _ in range(2):
        feeds.send(
            "taxi_rides",
            "seq ride_id is_start event_time",
            (2, 1, True, 5),
            (1, 1, True, 9),
            (3, 1, False, 30),
        )
        feeds.send("taxi_fares", "seq ride_id tip", (4, 1, 1.0), (5, 1, 2.0))
        results.append(to_sorted_tuples(feeds.run(job)))
    assert results[0] == results[1] != []


@scenario
def test_order_dependent_job_fails_on_out_of_order_files(feeds):
    feeds.send("card_transactions", "seq account_id amount", (10, 1, 600.0))
    feeds.run(fraud_alerts)
    feeds.send("card_transactions", "seq account_id amount", (9, 1, 0.5))
    with pytest.raises(StreamingQueryException, match="arrival order"):
        feeds.run(fraud_alerts)


@scenario
def test_deduplication_fails_when_first_row_arrives_out_of_order(feeds):
    feeds.send("taxi_rides", "seq ride_id is_start", (10, 1, True))
    feeds.run(dedup_first)
    feeds.send("taxi_rides", "seq ride_id is_start", (9, 1, True))
    with pytest.raises(StreamingQueryException, match="arrival order"):
        feeds.run(dedup_first)


@scenario
def test_new_file_with_old_modification_time_is_read_once(feeds):
    feeds.send("taxi_fares", "driver_id", (1,))
    for file in feeds.landing.glob("taxi_fares.parquet/*"):
        os.utime(file)
    feeds.run(driver_totals_upsert)
    feeds.send("taxi_fares", "driver_id", (1,))
    for _ in range(2):
        assert_rows(feeds.run(driver_totals_upsert), [(1, 2, 0, 0, 2)])


@pytest.mark.parametrize("was_kept_open", [False, True])
def test_rejects_input_after_end_of_stream_and_preserves_published_alerts(
    feeds, was_kept_open
):
    feeds.send("taxi_rides", "ride_id is_start event_time", (1, True, 0))
    feeds.run(long_ride_alerts, keep_open=was_kept_open)
    assert_rows(feeds.run(long_ride_alerts, keep_open=False), [(1, 0, "timeout")])
    feeds.send("taxi_rides", "ride_id is_start event_time", (1, False, 60))
    with pytest.raises(StreamingQueryException, match="took its input as complete"):
        feeds.run(long_ride_alerts)
    assert_rows(select_in_seconds(feeds.side_table("alerts")), [(1, 0, "timeout")])


@scenario
def test_job_starts_with_empty_source_directory(feeds):
    for file in feeds.landing.glob("card_transactions.parquet/*"):
        file.unlink()
    assert_rows(feeds.run(late_updates_upsert), [])
    feeds.send("card_transactions", "account_id event_time amount", (1, 10, 1.0))
    assert_rows(feeds.run(late_updates_upsert), [(1, 0, 1, 100)])


@scenario
def test_both_queries_of_running_job_process_new_input(feeds):
    with feeds.running(late_updates_upsert) as job:
        feeds.await_commit(0, job)
        feeds.send("card_transactions", "account_id event_time amount", (1, 10, 1.0))
        feeds.await_commit(1, job)
    assert_rows(select_in_seconds(job.result()), [(1, 0, 1, 100)])


@scenario
def test_ledger_continues_from_backfill_totals_without_reprocessing_history(feeds):
    columns = "account_id arrived_at event_time amount"
    settings = {"handover": "1970-01-01T00:01:00Z"}
    feeds.send("card_transactions", columns, (1, 0, 5, 1.0))
    feeds.run(account_ledger_handover, **settings)
    backfill_files = sorted(feeds.output.glob("*/batch=-2/*"))
    feeds.send(
        "card_transactions", columns, (1, 30, 6, 2.0), (1, 60, 7, -4.0), (1, 50, 8, 8.0)
    )
    expected = [(1, False, 100), (2, False, 300), (3, True, -100), (4, True, 700)]
    assert_rows(
        feeds.run(account_ledger_handover, **settings),
        [(seq, 1, *rest, 1, 5) for seq, *rest in expected],
    )
    assert sorted(feeds.output.glob("*/batch=-2/*")) == backfill_files != []


@scenario
def test_revenue_emits_on_window_close_and_includes_fares_without_lookup_result(feeds):
    feeds.send(
        "taxi_fares", "ride_id start_time total_fare", (-1, 10, 1.0), (500, 20, 2.0)
    )
    assert_rows(feeds.run(booking_channel_revenue), [])
    feeds.send(
        "taxi_fares",
        "ride_id start_time total_fare",
        (6, 30, 4.0),
        (1, 60, 8.0),
        (6, 40, 16.0),
    )
    assert_rows(feeds.run(booking_channel_revenue), [(0, 6, 2, 500), (0, None, 1, 200)])
    assert_rows(feeds.side_table("late_fares").select("seq", "total_fare"), [(5, 16.0)])


@scenario
def test_shift_closes_when_other_drivers_advance_stream_time(feeds):
    feeds.send(
        "taxi_rides", "driver_id is_start arrived_at", (1, False, 0), (2, True, 600)
    )
    assert_rows(feeds.run(driver_shift_log), [])
    feeds.send("taxi_rides", "driver_id is_start arrived_at", (2, False, 601))
    assert_rows(feeds.run(driver_shift_log), [(1, 0, 600, 1, 0)])


@scenario
def test_discrepancies_are_emitted_after_both_streams_pass_window_end(feeds):
    feeds.send(
        "taxi_rides",
        "driver_id ride_id is_start event_time",
        (1, 1, True, 10),
        (1, 2, True, 3620),
    )
    feeds.send("taxi_fares", "driver_id ride_id start_time", (1, 2, 3600), (1, 1, 10))
    assert_rows(feeds.run(ride_fare_discrepancies), [])
    feeds.send(
        "taxi_rides", "driver_id ride_id is_start event_time", (1, 3, True, 3700)
    )
    assert_rows(feeds.run(ride_fare_discrepancies), [(1, 0, 1, 1, 0)])
    assert feeds.side_table("late_fares").columns == arrow_schema("taxi_fares").names
    assert_rows(feeds.side_table("late_fares").select("seq"), [(4,)])


@scenario
def test_late_reading_appends_pairs_only_within_allowed_lateness(feeds):
    def send_and_run(*readings):
        feeds.send(
            "sensor_readings",
            "sensor_id kind event_time",
            *(("s", *reading) for reading in readings),
        )
        return [
            (*pair[:3], pair[-1])
            for pair in to_sorted_tuples(feeds.run(sensor_pair_log))
        ]

    assert send_and_run(
        ("temperature", 1), ("smoke", 6), ("temperature", 15), ("smoke", 25)
    ) == [(1, 2, 0, False)]
    logged_pairs = send_and_run(
        ("smoke", 7), ("temperature", 200), ("smoke", 300), ("smoke", 8)
    )
    assert logged_pairs == [(1, 2, 0, False), (1, 5, 0, True)]
    assert_rows(
        feeds.side_table("refused_readings").select("seq", "kind"), [(8, "smoke")]
    )


@scenario
def test_late_transaction_merges_published_sessions_and_too_late_transaction_is_dropped(
    feeds,
):
    feeds.send("card_transactions", "account_id event_time", (1, 0), (1, 1200))
    feeds.run(session_revision_log)
    feeds.send("card_transactions", "account_id event_time", (2, 1805))
    on_time_sessions = [
        (1, 1, 0, 600, "on_time", 1, 0),
        (2, 1, 1200, 1800, "on_time", 1, 0),
    ]
    assert_rows(feeds.run(session_revision_log), on_time_sessions)
    feeds.send(
        "card_transactions",
        "account_id event_time amount",
        (1, 600, 1.0),
        (3, -600, 2.0),
    )
    merged = (4, 1, 0, 1800, "late", 3, 2)
    assert_rows(feeds.run(session_revision_log), [*on_time_sessions, merged])
    assert_rows(
        select_in_seconds(
            UpsertTable.open(feeds.spark, str(feeds.output / "sessions")).read()
        ),
        [merged],
    )
    assert_rows(select_in_seconds(feeds.side_table("dropped")), [(5, 0, 3, -600, 2.0)])


def test_rejects_output_tables_from_another_checkpoint(spark, feeds, tmp_path):
    feeds.send("taxi_fares", "driver_id start_time tip", (1, 10, 2.0))
    feeds.run(top_tips_per_window, keep_open=False)
    with pytest.raises(ValueError, match="another checkpoint"):
        top_tips_per_window(
            spark,
            str(feeds.landing),
            Run(str(feeds.output), checkpoint=str(tmp_path / "new")),
        )


@scenario
def test_running_job_picks_up_new_files_and_rules_and_resumes_after_cancellation(feeds):
    def send_rule_revision(revision_id, valid_from, min_amount):
        columns = "revision_id rule_id valid_from min_amount is_enabled"
        feeds.send(
            "alert_rules", columns, (revision_id, 1, valid_from, min_amount, True)
        )

    def send_transaction(arrived_at):
        feeds.send(
            "card_transactions", "account_id arrived_at amount", (1, arrived_at, 50.0)
        )

    send_rule_revision(1, valid_from=0, min_amount=100.0)
    send_transaction(arrived_at=5)
    with feeds.running(keyed_rule_hits) as job:
        feeds.await_commit(0, job)
        send_rule_revision(2, valid_from=10, min_amount=20.0)
        send_transaction(arrived_at=15)
        feeds.await_commit(1, job)
    assert_rows(job.result().select("hit_cnt"), [(1,)])
    send_transaction(arrived_at=25)
    assert_rows(feeds.run(keyed_rule_hits), [(1, 1, 2, 4, 5)])


@scenario
def test_sensor_goes_offline_on_processing_time_timeout_without_new_input(feeds):
    feeds.send("sensor_readings", "sensor_id", ("a",), ("b",), ("b",))
    with feeds.running(sensor_presence, timeout="1 millisecond") as job:
        feeds.await_commit(1, job)
        presence_table = UpsertTable.open(feeds.spark, str(feeds.output / "presence"))
        assert_rows(presence_table.read(), [("a", False, 1, 1), ("b", False, 2, 3)])
    feeds.send("sensor_readings", "sensor_id", ("b",))
    assert_rows(feeds.run(sensor_presence), [("a", False, 1, 1), ("b", True, 3, 4)])
