import asyncio
import time
import uuid
from contextlib import asynccontextmanager

import pytest
from pyspark.errors import PythonException

from millrace.operators.lookups import Service, async_lookup
from tests.support.events import table
from tests.support.results import assert_rows


def _make_delayed_service(log_dir, **options) -> Service:
    """Create a service that sleeps for `key` milliseconds and returns the in-flight request count at request start."""

    @asynccontextmanager
    async def connect():
        log_file = log_dir / uuid.uuid4().hex
        log_file.write_text("open")
        in_flight = 0

        async def lookup(delay_ms):
            nonlocal in_flight
            in_flight += 1
            in_flight_at_start = in_flight
            try:
                await asyncio.sleep(delay_ms / 1000)
            finally:
                in_flight -= 1
            return in_flight_at_start

        try:
            yield lookup
        finally:
            log_file.write_text("closed")

    return Service(connect, answer_type="int", **options)


def _make_waits_df(spark, delays_ms):
    return table(spark, "wait INT", [(delay_ms,) for delay_ms in delays_ms]).coalesce(1)


def _read_client_states(log_dir):
    return [log_file.read_text() for log_file in log_dir.iterdir()]


@pytest.mark.parametrize(
    ("ordered", "expected"), [(True, [600, 300, 0]), (False, [0, 300, 600])]
)
def test_emits_results_in_input_or_completion_order(spark, tmp_path, ordered, expected):
    result_df = async_lookup(
        _make_waits_df(spark, [600, 300, 0]),
        "wait",
        _make_delayed_service(tmp_path),
        ordered=ordered,
    )
    assert_rows(result_df.select("emit_no", "wait"), enumerate(expected, start=1))


@pytest.mark.parametrize("ordered", [True, False])
def test_concurrency_reaches_capacity_with_one_client_across_batches(
    spark, tmp_path, ordered
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    service = _make_delayed_service(tmp_path, capacity=7)
    result_rows = async_lookup(
        _make_waits_df(session, [100] * 40), "wait", service, ordered=ordered
    ).collect()
    assert [row.emit_no for row in result_rows] == list(range(1, 41))
    assert max(row.answer for row in result_rows) == 7
    assert _read_client_states(tmp_path) == ["closed"]


@pytest.mark.parametrize(
    ("substitutes", "expected"),
    [([-1], [(60_000, -1, True), (0, 2, False)]), ([], [(0, 2, False)])],
)
def test_timeout_handler_returns_fallback_or_drops_row(
    spark, tmp_path, substitutes, expected
):
    service = _make_delayed_service(tmp_path, timeout="100 milliseconds")
    result_df = async_lookup(
        _make_waits_df(spark, [60_000, 0]),
        "wait",
        service,
        ordered=True,
        on_timeout=lambda key: substitutes,
    )
    assert_rows(result_df.select("wait", "answer", "timed_out"), expected)


def test_unhandled_timeout_fails_job_and_closes_client(spark, tmp_path):
    with pytest.raises(PythonException, match="60000 timed out"):
        async_lookup(
            _make_waits_df(spark, [0, 60_000]),
            "wait",
            _make_delayed_service(tmp_path, timeout="100 milliseconds"),
        ).collect()
    assert _read_client_states(tmp_path) == ["closed"]


def test_service_error_is_not_treated_as_timeout(spark, tmp_path):
    with pytest.raises(PythonException, match="TypeError"):
        async_lookup(
            _make_waits_df(spark, [None]),
            "wait",
            _make_delayed_service(tmp_path),
            on_timeout=lambda key: [],
        ).collect()


def test_blocked_event_loop_does_not_cause_spurious_timeouts(spark):
    @asynccontextmanager
    async def connect():
        async def lookup(blocking_ms):
            time.sleep(blocking_ms / 1000)
            await asyncio.sleep(0.001)
            return "done"

        yield lookup

    result_df = async_lookup(
        _make_waits_df(spark, [0, 300, 0]),
        "wait",
        Service(connect, timeout="100 milliseconds"),
    )
    assert [row.answer for row in result_df.collect()] == ["done"] * 3
