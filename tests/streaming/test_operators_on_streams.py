"""Batch/streaming parity tests for operators, including use cases that no job exercises."""

import pytest
from pyspark.sql.functions import col

from millrace.operators.joins import cogroup_windows, window_join
from millrace.operators.lookups import async_lookup
from millrace.operators.measures import aggregate, row_count, total
from millrace.operators.unions import INPUT
from millrace.operators.windows import START, sliding, tumbling
from millrace.plans.fares.bookings import STUB_BOOKING_SERVICE
from millrace.sources.tables import read_table
from millrace.streaming.job import Run, StreamJob
from millrace.streaming.rolling import update_running_totals
from tests.support.deliveries import write_feed_file
from tests.support.results import assert_rows, to_sorted_tuples


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, "test", Run(str(tmp_path)))


def test_window_join_matches_batch_and_evicts_expired_state(
    spark, job, sample_data, tmp_path
):
    def join_readings(readings):
        sides = (
            readings.filter(col("kind") == kind) for kind in ("temperature", "smoke")
        )
        joined = window_join(
            *sides, ["sensor_id"], sliding("event_time", "10 seconds", "5 seconds")
        )
        return joined.select(
            col("left.seq").alias("a"),
            col("right.seq").alias("b"),
            "left.event_time",
            START,
        )

    stream_df = job.read(str(sample_data), "sensor_readings").withWatermark(
        "event_time", "1 minute"
    )
    batch_df = read_table(spark, str(sample_data), "sensor_readings")
    assert_rows(
        job.append(join_readings(stream_df), "pairs"),
        to_sorted_tuples(join_readings(batch_df)),
    )
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{tmp_path}/checkpoint/query")
    )
    assert state_df.count() < batch_df.count() / 10


def test_cogroup_matches_batch(spark, job, sample_data):
    def count_events(rides):
        window = tumbling("event_time", "1 hour")
        cogrouped = cogroup_windows(
            ["driver_id"],
            window,
            start=rides.filter("is_start"),
            end=rides.filter("NOT is_start"),
        )
        measures = {name: row_count(col(INPUT) == name) for name in ("start", "end")}
        return aggregate(cogrouped, ["driver_id", START], measures)

    result_df = job.upsert(
        count_events(job.read(str(sample_data), "taxi_rides")),
        "counts",
        ["driver_id", START],
    )
    assert_rows(
        result_df,
        to_sorted_tuples(
            count_events(read_table(spark, str(sample_data), "taxi_rides"))
        ),
    )


def test_async_lookup_matches_batch(spark, job, sample_data):
    def look_up_codes(fares):
        return async_lookup(
            fares, "ride_id", STUB_BOOKING_SERVICE, on_timeout=lambda ride_id: []
        ).select(*fares.columns, "answer")

    result_df = job.append(
        look_up_codes(job.read(str(sample_data), "taxi_fares")), "codes"
    )
    assert_rows(
        result_df,
        to_sorted_tuples(
            look_up_codes(read_table(spark, str(sample_data), "taxi_fares"))
        ),
    )


def test_global_running_total_continues_across_micro_batches(spark, tmp_path):
    for seqs in ([2, 1], [3], [5, 4]):
        write_feed_file(tmp_path, "text_lines", [{"seq": seq} for seq in seqs])
    job = StreamJob(spark, "test", Run(str(tmp_path / "output"), files_per_batch=1))
    totals_table = job.append_table("totals")
    measures = {"sum": total("seq")}

    def process_batch(batch):
        totals_table.write(
            update_running_totals(batch, batch.rows, [], ["seq"], measures), batch.id
        )

    lines = job.read(str(tmp_path), "text_lines").select("seq")
    job.each_batch(lines, process_batch, state=aggregate(lines, [], measures))
    assert_rows(totals_table.read(), [(1, 1), (2, 3), (3, 6), (4, 10), (5, 15)])
