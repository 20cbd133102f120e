import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, struct

from millrace.operators.episodes import EPISODE_NO, EpisodeSpec, split_episodes
from millrace.operators.unions import connect
from millrace.plans.sensors.alarms import SustainedHeatAlarm, overheat_timers
from millrace.plans.sensors.temperatures import filter_temperatures
from millrace.plans.trips.matching import unmatched_ride_timeouts
from millrace.session import resolve_output_dir
from millrace.sources.tables import file_stream_reader, read_table
from millrace.streaming.arrival import WatermarkedRows
from millrace.streaming.job import Run, StreamJob
from millrace.streaming.keyed_logic import ConnectedLogic, KeyedLogic, run_keyed_logic
from tests.support.awkward_tables import SECOND, write_edge_case_tables
from tests.support.events import events, select_in_seconds
from tests.support.results import assert_rows, to_sorted_tuples
from tests.support.side_by_side import scenario


class TimerLogic(KeyedLogic):
    """Set a timer at ``abs(value)`` seconds if the value is positive, else delete it. Timers emit the key's row count."""

    state_schema = "rows INT"
    output_schema = "fired_at TIMESTAMP, rows_seen INT"

    def on_row(self, row, context):
        context.state["rows"] = context.state.get("rows", 0) + 1
        update_timer = context.timers.set if row.value > 0 else context.timers.delete
        update_timer(abs(row.value) * SECOND)

    def on_timer(self, time, context):
        yield time, context.state["rows"]


def _run(df, logic, keys=("key",), time_col="time"):
    spark = df.sparkSession
    run_dir = resolve_output_dir(spark, "logic", None)
    df.dropna(subset=time_col).write.parquet(f"{run_dir}/input")
    job = StreamJob(spark, "test", Run(run_dir))
    stream_df = file_stream_reader(spark).schema(df.schema).load(f"{run_dir}/input")
    output_df = run_keyed_logic(
        job,
        stream_df,
        lambda batch: WatermarkedRows(batch.rows, None),
        keys,
        time_col,
        [time_col, "seq"],
        logic,
    )
    return select_in_seconds(job.append(output_df, "outputs"))


@scenario
def test_timers_fire_once_in_order_after_rows_with_same_timestamp(feeds):
    df = events(feeds.spark, [0, 1, 2, 5, 6, None], values=[5, 5, 3, 99, 99, 1])
    assert_rows(_run(df, TimerLogic()), [("k", 3, 3), ("k", 5, 4), ("k", 99, 5)])


@scenario
def test_timer_deletion_is_scoped_to_key(feeds):
    df = events(feeds.spark, [0, 0, 5], values=[5, 5, -5], keys=["a", None, "a"])
    assert_rows(_run(df, TimerLogic()), [(None, 5, 1)])


@scenario
def test_timer_callback_can_register_another_timer(feeds):
    class RepeatingTimerLogic(TimerLogic):
        def on_timer(self, time, context):
            if time < 3 * SECOND:
                context.timers.set(time + SECOND)
            return super().on_timer(time, context)

    assert_rows(
        _run(events(feeds.spark, [0]), RepeatingTimerLogic()),
        [("k", 1, 1), ("k", 2, 1), ("k", 3, 1)],
    )


@scenario
def test_connected_inputs_share_state(feeds):
    class OrderPricingLogic(ConnectedLogic):
        state_schema = "price BIGINT"
        output_schema = "cost BIGINT"

        def on_price(self, row, context):
            context.state["price"] = row.price["value"]

        def on_order(self, row, context):
            yield (row.order["value"] * context.state.get("price", 0),)

    prices_df = events(feeds.spark, [1, 3], values=[10, 20])
    orders_df = events(feeds.spark, [0, 2, 4], values=[1, 2, 3])
    connected_df = connect(["key", "time", "seq"], price=prices_df, order=orders_df)
    assert_rows(
        _run(connected_df, OrderPricingLogic()), [("k", 0), ("k", 20), ("k", 60)]
    )


@scenario
def test_splitting_key_into_episodes_does_not_change_output(feeds):
    class UnsplitHeatAlarm(SustainedHeatAlarm):
        def episodes(self):
            return None

    feeds.output.mkdir()
    readings_df = filter_temperatures(
        read_table(
            feeds.spark,
            str(write_edge_case_tables(feeds.output, seed=1)),
            "sensor_readings",
        )
    )
    split_df, unsplit_df = (
        _run(readings_df, logic_cls(60, 50, "20 seconds"), ["sensor_id"], "event_time")
        for logic_cls in (SustainedHeatAlarm, UnsplitHeatAlarm)
    )
    assert_rows(split_df, to_sorted_tuples(unsplit_df))


@pytest.mark.parametrize(("resumes", "resumed"), [(False, []), (True, [0, 1, 2, 5])])
def test_split_episodes_separates_complete_episodes_and_prunes_rows_once_decided(
    spark, resumes, resumed
):
    episode_spec = EpisodeSpec(
        opens=col("value") > 0, closes=col("value") < 0, decided_after="2 seconds"
    )
    df = events(spark, range(100), values=[0] * 5 + [-1] + [1] * 89 + [-1, 1, -1, 0, 1])
    split_df = split_episodes(
        df, ["key"], "time", ["time", "seq"], episode_spec, resumes=resumes
    )
    expected = {0: [*resumed, 99], 1: [6, 7, 8, 95], 2: [96, 97]}
    assert_rows(
        split_df.select(EPISODE_NO, "seq"),
        [(episode_no, seq) for episode_no, seqs in expected.items() for seq in seqs],
    )


@scenario
def test_state_and_timers_persist_in_state_store_and_timers_fire_for_idle_key(feeds):
    feeds.send(
        "sensor_readings",
        "sensor_id kind event_time reading",
        ("a", "temperature", 0, 70.0),
    )
    feeds.send(
        "sensor_readings",
        "sensor_id kind event_time reading",
        ("b", "temperature", 20, 1.0),
    )
    assert_rows(feeds.run(overheat_timers, max_delay="0 seconds"), [])
    assert (
        feeds.state_rows(stateVarName="state")
        == feeds.state_rows(readRegisteredTimers=True)
        == 1
    )
    feeds.send(
        "sensor_readings",
        "sensor_id kind event_time reading",
        ("b", "temperature", 21, 1.0),
    )
    assert_rows(
        feeds.run(overheat_timers, max_delay="0 seconds"), [(1, "a", 20, 1, 70.0)]
    )
    assert feeds.state_rows(readRegisteredTimers=True) == 0


@scenario
def test_query_fails_when_logic_retains_state_after_episode(feeds):
    class StateLeakingLogic(TimerLogic):
        def episodes(self):
            return EpisodeSpec(opens=col("value") > 0, closes=col("value") < 0)

    with pytest.raises(StreamingQueryException, match="kept state"):
        _run(events(feeds.spark, [0, 1], values=[5, -5]), StateLeakingLogic())


@scenario
def test_bucketed_rides_share_state_rows_and_timers_but_keep_per_key_deadlines(feeds):
    ride_ids = [7919**4 * i for i in range(200)]

    def collect_timeouts(**options):
        return sorted(
            (row[0], row[-1])
            for row in to_sorted_tuples(
                feeds.run(unmatched_ride_timeouts, buckets=4, **options)
            )
        )

    feeds.send(
        "taxi_rides",
        "ride_id is_start arrived_at",
        *((ride_id, True, arrived_at) for arrived_at, ride_id in enumerate(ride_ids)),
    )
    assert collect_timeouts() == []
    assert (
        feeds.state_rows(stateVarName="state")
        == feeds.state_rows(readRegisteredTimers=True)
        == 4
    )

    deadlines = [
        (ride_id, arrived_at + 300) for arrived_at, ride_id in enumerate(ride_ids)
    ]
    feeds.send("taxi_rides", "ride_id is_start arrived_at", (-1, True, 400))
    feeds.send("taxi_fares", "ride_id arrived_at", (-1, 400))
    assert collect_timeouts() == deadlines[:100]

    feeds.send(
        "taxi_fares",
        "ride_id arrived_at",
        (-1, 9000),
        *((ride_id, 250) for ride_id in ride_ids[::2]),
    )
    assert collect_timeouts(keep_open=False) == deadlines[1::2]
    assert feeds.state_rows(readRegisteredTimers=True) == 0


@scenario
def test_bucket_rewrite_preserves_struct_keys_nested_state_and_timers_without_state(
    feeds,
):
    class ReminderLogic(KeyedLogic):
        state_schema = "charge STRUCT<amounts: ARRAY<DOUBLE>>"
        output_schema = "fired_at TIMESTAMP, amount DOUBLE"

        def on_row(self, row, context):
            context.timers.set(row.event_time + 100 * SECOND + 999)
            if row.amount is not None:
                context.state["charge"] = {"amounts": [row.amount]}

        def on_timer(self, time, context):
            yield time, (
                context.state.pop("charge")["amounts"][0] if context.state else None
            )

    def run_reminder_job(spark, data_dir, run):
        job = StreamJob(spark, "test", run)
        transactions_df = job.read(data_dir, "card_transactions").withColumn(
            "key", struct("account_id")
        )
        reminders_df = run_keyed_logic(
            job,
            transactions_df,
            lambda batch: WatermarkedRows(batch.rows, 0),
            ["key"],
            "event_time",
            ["seq"],
            ReminderLogic(),
            1,
        )
        return job.append(
            reminders_df.select("key.account_id", "fired_at", "amount"), "reminders"
        )

    feeds.send(
        "card_transactions",
        "account_id event_time amount",
        (None, 1, 5.0),
        (2, 2, None),
    )
    assert_rows(feeds.run(run_reminder_job), [])
    feeds.send("card_transactions", "account_id event_time amount", (3, 3, 7.0))
    assert_rows(feeds.run(run_reminder_job), [])
    assert_rows(
        feeds.run(run_reminder_job, keep_open=False),
        [(None, 101, 5.0), (2, 102, None), (3, 103, 7.0)],
    )
    assert feeds.state_rows(stateVarName="state") == 0
