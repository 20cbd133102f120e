"""Tests that micro-batch cost depends on the batch's own rows, not on accumulated history or key skew."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from millrace.plans.catalog import discover_jobs
from millrace.plans.rides.activity import taxi_turnarounds
from millrace.plans.trips.matching import ride_fare_pairing
from millrace.sources.tables import table_path
from millrace.streaming.eviction import sum_recent_values
from millrace.streaming.job import Run, StreamJob
from millrace.streaming.rolling import track_previous_rows
from tests.support.results import to_sorted_tuples
from tests.support.work import measure_task_metrics

ROWS = 100


def _deliver_new_keys(feeds, batch_index: int) -> None:
    """Send rows that all remain in state: unpaired rides, ends without starts, and new accounts, words and sensors."""
    ids = [7919 * (batch_index * ROWS + i) % 100_003 for i in range(ROWS)]
    event_time = 10_000 * (batch_index + 1)
    feeds.send(
        "taxi_rides",
        "ride_id is_start event_time",
        *((ride_id, ride_id % 2 == 0, event_time) for ride_id in ids),
    )
    feeds.send(
        "taxi_fares",
        "ride_id driver_id start_time",
        *((-1, driver_id, event_time) for driver_id in ids),
    )
    feeds.send(
        "card_transactions",
        "account_id event_time amount",
        *((account_id, event_time, 1.0) for account_id in ids),
    )
    feeds.send("text_lines", "line", *((f"w{word_id}",) for word_id in ids))
    readings = ((f"s{sensor_id}", "temperature", event_time, 70.0) for sensor_id in ids)
    feeds.send("sensor_readings", "sensor_id kind event_time reading", *readings)


@pytest.mark.parametrize(
    "name",
    [
        "control_word_filter",
        "fire_early",
        "fraud_alerts",
        "long_ride_alerts",
        "overheat_timers",
        "ride_fare_pairing",
    ],
)
def test_rows_read_and_written_stay_flat_as_history_grows(spark, feeds, name):
    def measure_run(*batch_indexes):
        for batch_index in batch_indexes:
            _deliver_new_keys(feeds, batch_index)
        return measure_task_metrics(spark, lambda: feeds.run(discover_jobs()[name]))

    _ = measure_run(0)
    baseline_metrics = measure_run(1)
    _ = measure_run(*range(2, 19))
    final_metrics = measure_run(19)
    assert baseline_metrics.rows_read > 0
    assert all(
        final <= 1.2 * baseline
        for baseline, final in zip(baseline_metrics, final_metrics, strict=True)
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("join_tumbling", ["sensor_readings"]),
        ("long_ride_alerts", ["taxi_rides"]),
        ("ride_fare_pairing", ["taxi_rides", "taxi_fares"]),
        ("tips_with_late_output", ["taxi_fares"]),
        ("top_tips_per_window", ["taxi_fares"]),
        ("fraud_alerts", ["card_transactions"]),
        ("rolling_max_start_cell", ["taxi_rides"]),
        ("running_word_count", ["text_lines"]),
    ],
)
def test_each_input_is_read_once(spark, sample_data, monkeypatch, name, tables):
    queries, original_start = [], StreamJob._start
    monkeypatch.setattr(
        StreamJob,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    discover_jobs()[name](spark, str(sample_data))
    source_row_count = sum(
        pq.read_metadata(table_path(str(sample_data), table)).num_rows
        for table in tables
    )
    assert (
        sum(progress.numInputRows for progress in queries[0].recentProgress)
        == source_row_count
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda readings: track_previous_rows(readings, ["sensor_id"], ["seq"], 3),
        lambda readings: sum_recent_values(
            readings, ["sensor_id"], "event_time", "reading", "3 seconds"
        ),
    ],
    ids=["earlier rows", "recent sums"],
)
def test_stateful_operator_shuffles_few_rows_for_hot_key(spark, feeds, operator):
    feeds.send(
        "sensor_readings",
        "sensor_id event_time reading",
        *(("hot", second, 1.0) for second in range(5000)),
    )
    job = StreamJob(spark, "test", Run(str(feeds.output)))
    updates = operator(job.read(str(feeds.landing), "sensor_readings"))
    assert (
        measure_task_metrics(
            spark, lambda: job.upsert(updates, "updates", ["sensor_id"])
        ).rows_shuffled
        == 3
    )


def test_hot_ride_key_produces_one_state_summary_even_when_pairs_shift(feeds):
    feeds.send("taxi_rides", "seq ride_id is_start", (0, 2, True))
    feeds.send("taxi_fares", "seq ride_id", (0, 1))
    feeds.run(ride_fare_pairing)
    feeds.send(
        "taxi_rides",
        "seq ride_id is_start",
        *((seq, 1, True) for seq in range(1, 2000, 2)),
    )
    feeds.send("taxi_fares", "seq ride_id", *((seq, 1) for seq in range(2, 2001, 2)))
    assert [pair[:2] for pair in to_sorted_tuples(feeds.run(ride_fare_pairing))] == [
        (seq, seq - 1) for seq in range(1, 2000, 2)
    ]
    staged_df = feeds.spark.read.parquet(f"{feeds.output}/checkpoint/intake/rows/step1")
    assert staged_df.filter("last_row IS NOT NULL").count() == 1


def test_join_output_for_hot_taxi_key_is_balanced_across_tasks(spark, feeds):
    session, rows_per_side = spark.newSession(), 400
    session.conf.set("spark.sql.shuffle.partitions", 8)
    rides = [
        (ride_id, ride_id >= rows_per_side, 1, 100 + (ride_id >= rows_per_side))
        for ride_id in range(2 * rows_per_side)
    ]
    # Put a few rows for the same taxi in a separate file, where the key is not detected as skewed.
    for file_rows in (rides[3:-3], rides[:3] + rides[-3:]):
        feeds.send("taxi_rides", "ride_id is_start taxi_id event_time", *file_rows)
    pairs = taxi_turnarounds(
        session, str(feeds.landing), Run(str(feeds.output), files_per_batch=2)
    )
    rows = pairs.select(
        "end_seq", "start_seq", input_file_name().alias("file")
    ).toArrow()
    assert (
        len(rows.group_by(["end_seq", "start_seq"]).aggregate([]))
        == len(rows)
        == rows_per_side**2
    )
    assert max(Counter(rows["file"].to_pylist()).values()) < 2 * len(rows) / 8
