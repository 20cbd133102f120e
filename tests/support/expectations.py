"""Validate job results against reference SQL if available, otherwise a reference implementation or invariants."""

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa

from millrace.plans.catalog import discover_jobs, get_result_sql
from millrace.sources.tables import EVENT_TIME_COLUMNS
from tests.support.awkward_tables import SECOND
from tests.support.brute_force import (
    replay_late_sessions,
    replay_session_firings,
    shortest_float_text,
)
from tests.support.results import (
    assert_rows,
    assert_same_result,
    to_arrow_table,
    run_sql,
    read_feed_rows,
    to_sorted_tuples,
)

MINUTE, HOUR = 60 * SECOND, 3600 * SECOND


def assert_job_result(job_name: str, result: pa.Table, data_dir: Path) -> None:
    """Assert that ``result`` is the job's expected output for the tables in ``data_dir``, with default parameters."""
    if statement := get_result_sql(discover_jobs()[job_name]):
        assert_same_result(result, run_sql(statement, data_dir))
    else:
        NON_SQL_CHECKS[job_name](result, data_dir)


def _check_late_session_merges(result: pa.Table, data_dir: Path) -> None:
    transactions = [
        (row["seq"], row["account_id"], row["event_time"])
        for row in read_feed_rows(data_dir, "card_transactions")
    ]
    assert_rows(
        result,
        replay_late_sessions(
            transactions, gap=10 * MINUTE, delay=5 * SECOND, lateness=30 * MINUTE
        ),
    )


def _check_session_revision_log(result: pa.Table, data_dir: Path) -> None:
    transactions = [
        (row["seq"], row["account_id"], row["event_time"])
        for row in read_feed_rows(data_dir, "card_transactions")
    ]
    assert_rows(
        result,
        replay_session_firings(
            transactions, gap=10 * MINUTE, delay=5 * SECOND, lateness=30 * MINUTE
        ),
    )


def _format_field(name: str, value: object) -> str:
    if value is None:
        return "null"
    if name == "is_start":
        return "START" if value else "END"
    if name.endswith("_time"):
        precision = (
            "microseconds"
            if value % 1000
            else "milliseconds" if value % SECOND else "seconds"
        )
        timestamp = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=value)
        return timestamp.isoformat(timespec=precision).replace("+00:00", "Z")
    return shortest_float_text(value) if isinstance(value, float) else str(value)


def _lines_by_seq(rows: list[dict]) -> dict[int, str]:
    return {
        row["seq"]: ",".join(
            _format_field(name, row[name])
            for name in row
            if name not in ("seq", "arrived_at")
        )
        for row in rows
    }


def _check_export_record_lines(result: pa.Table, data_dir: Path) -> None:
    feeds = {
        "ride": read_feed_rows(data_dir, "taxi_rides"),
        "fare": read_feed_rows(data_dir, "taxi_fares"),
    }
    assert_rows(
        result,
        [
            (feed, *line)
            for feed, rows in feeds.items()
            for line in _lines_by_seq(rows).items()
        ],
    )


def _check_export_trip_lines(result: pa.Table, data_dir: Path) -> None:
    rides, fares = (
        _lines_by_seq(read_feed_rows(data_dir, table))
        for table in ("taxi_rides", "taxi_fares")
    )
    cleansed, pairs = (
        run_sql(get_result_sql(discover_jobs()[name]), data_dir)
        for name in ("ride_cleansing", "ride_fare_pairing")
    )
    expected = [
        ("city_ride", *line)
        for line in _lines_by_seq(to_arrow_table(cleansed).to_pylist()).items()
    ]
    expected += [
        ("ride_and_fare", max(r, f), f"<{rides[r]} / {fares[f]}>")
        for r, f, *_ in to_sorted_tuples(pairs)
    ]
    assert_rows(result, expected)


def _check_approx_active_accounts(result: pa.Table, data_dir: Path) -> None:
    accounts_by_window = defaultdict(list)
    for row in read_feed_rows(data_dir, "card_transactions"):
        if row["event_time"] is not None and row["account_id"] is not None:
            for hours_back in range(12):
                accounts_by_window[
                    (row["event_time"] // HOUR - hours_back) * HOUR
                ].append(row["account_id"])
    assert_rows(
        result.drop_columns("account_cnt"),
        [(start, len(ids)) for start, ids in accounts_by_window.items()],
    )
    for start, _, estimate in to_sorted_tuples(result):
        exact_count = len(set(accounts_by_window[start]))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def _check_approx_lag_quantiles(result: pa.Table, data_dir: Path) -> None:
    lags = defaultdict(list)
    for feed, time_col in EVENT_TIME_COLUMNS.items():
        for row in read_feed_rows(data_dir, feed):
            if row[time_col] is not None:
                lags[feed, row["arrived_at"] // HOUR * HOUR].append(
                    (row["arrived_at"] - row[time_col]) // 1000
                )
    expected = [
        (*window, percentile, len(values))
        for window, values in lags.items()
        for percentile in (50, 90, 99)
    ]
    assert_rows(result.drop_columns("lag_ms"), expected)
    estimates = defaultdict(list)
    for feed, start, percentile, count, lag in to_sorted_tuples(result):
        values = np.array(lags[feed, start])
        assert lag in values
        assert (values <= lag).sum() >= (percentile - 0.5) / 100 * count - 1
        assert (values < lag).sum() <= (percentile + 0.5) / 100 * count + 1
        estimates[feed, start].append(lag)
    assert all(quantiles == sorted(quantiles) for quantiles in estimates.values())


def _check_pickup_clusters(result: pa.Table, data_dir: Path) -> None:
    pickups_sql = """SELECT start_lon::DOUBLE AS lon, start_lat::DOUBLE AS lat FROM taxi_rides
                 WHERE is_start AND lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41"""
    points = to_sorted_tuples(run_sql(pickups_sql, data_dir))
    clusters = to_sorted_tuples(result)
    assert [cluster[0] for cluster in clusters] == list(range(min(8, len(set(points)))))
    if not points:
        return
    assert [cluster[1:3] for cluster in clusters] == sorted(
        cluster[1:3] for cluster in clusters
    )
    points = np.array(points)
    centroids = np.array([cluster[1:3] for cluster in clusters])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for cluster_id, _, _, point_count in clusters:
        members = points[squared_distances.argmin(axis=1) == cluster_id]
        assert len(members) == point_count > 0
        assert np.linalg.norm(members.mean(axis=0) - centroids[cluster_id]) <= 0.0005
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def _check_lookup_ordered(result: pa.Table, data_dir: Path) -> None:
    matched_fares = [
        row for row in read_feed_rows(data_dir, "taxi_fares") if row["ride_id"] % 500
    ]
    expected = [
        (row["seq"], row["ride_id"], f"ref-{row['ride_id'] % 9973}")
        for row in matched_fares
    ]
    assert_rows(result.select(["seq", "ride_id", "answer"]), expected)
    emit_counts = Counter()
    for *_, slice_no, emit_no in to_sorted_tuples(result):
        emit_counts[slice_no] += 1
        assert emit_no == emit_counts[slice_no]


def _check_window_wall_clock(result: pa.Table, data_dir: Path) -> None:
    driver_counts = result.group_by("driver_id").aggregate([("event_cnt", "sum")])
    assert_rows(
        driver_counts,
        Counter(
            row["driver_id"] for row in read_feed_rows(data_dir, "taxi_rides")
        ).items(),
    )
    now = datetime.now(UTC).timestamp() * SECOND
    for window in to_arrow_table(result).to_pylist():
        assert (
            now - HOUR < window["window_start"] <= now
            and window["window_end"] == window["window_start"] + MINUTE
        )


def _assert_rows_preserved(table: str, result: pa.Table, data_dir: Path) -> list[dict]:
    """Assert that a job that only redistributes rows preserved all of them, and return the result rows."""
    source = run_sql(f"SELECT * FROM {table}", data_dir)
    common_columns = [
        name for name in result.column_names if name in source.column_names
    ]
    assert_same_result(result.select(common_columns), source.select(common_columns))
    rows = result.to_pylist()
    assert all(
        0 <= row["partition_no"] < row["partition_cnt"] == 8
        for row in rows
        if "partition_cnt" in row
    )
    return rows


def _check_read_in_slices(result: pa.Table, data_dir: Path) -> None:
    rows = _assert_rows_preserved("card_transactions", result, data_dir)
    assert not rows or {row["reader_no"] for row in rows} == {0, 1, 2, 3}


def _check_layout_by_key(result: pa.Table, data_dir: Path) -> None:
    key_partitions = {
        (row["driver_id"], row["partition_no"])
        for row in _assert_rows_preserved("taxi_rides", result, data_dir)
    }
    assert len(key_partitions) == len(dict(key_partitions))
    assert (
        len(key_partitions) < 100
        or max(Counter(dict(key_partitions).values()).values())
        <= len(key_partitions) / 2
    )


def _check_layout_random(result: pa.Table, data_dir: Path) -> None:
    rows = _assert_rows_preserved("taxi_rides", result, data_dir)
    for hot_key, _ in Counter(row["driver_id"] for row in rows).most_common(1):
        for subset in (rows, [row for row in rows if row["driver_id"] == hot_key]):
            sizes, mean_size = (
                Counter(row["partition_no"] for row in subset),
                len(subset) / 8,
            )
            assert all(
                abs(sizes[partition_no] - mean_size) <= 5 + 6 * mean_size**0.5
                for partition_no in range(8)
            )


def _assert_evenly_distributed(
    rows: list[dict], get_target_partitions: Callable[[int], range]
) -> None:
    sizes = Counter((row["slice_no"], row["partition_no"]) for row in rows)
    for slice_no, slice_size in Counter(row["slice_no"] for row in rows).items():
        partition_sizes = [
            sizes[slice_no, partition_no]
            for partition_no in get_target_partitions(slice_no)
        ]
        assert (
            sum(partition_sizes) == slice_size
            and max(partition_sizes) - min(partition_sizes) <= 1
        )
    assert not rows or len({row["slice_no"] for row in rows}) >= 2


def _check_layout_balanced(result: pa.Table, data_dir: Path) -> None:
    _assert_evenly_distributed(
        _assert_rows_preserved("taxi_rides", result, data_dir),
        lambda slice_no: range(8),
    )


def _check_layout_rescaled(result: pa.Table, data_dir: Path) -> None:
    rows = _assert_rows_preserved("taxi_fares", result, data_dir)
    _assert_evenly_distributed(
        rows, lambda slice_no: range(2 * slice_no, 2 * slice_no + 2)
    )


NON_SQL_CHECKS = {
    "approx_active_accounts": _check_approx_active_accounts,
    "approx_lag_quantiles": _check_approx_lag_quantiles,
    "export_record_lines": _check_export_record_lines,
    "export_trip_lines": _check_export_trip_lines,
    "late_session_merges": _check_late_session_merges,
    "layout_balanced": _check_layout_balanced,
    "layout_by_key": _check_layout_by_key,
    "layout_random": _check_layout_random,
    "layout_rescaled": _check_layout_rescaled,
    "lookup_ordered": _check_lookup_ordered,
    "partitioned_source_scan": _check_read_in_slices,
    "pickup_clusters": _check_pickup_clusters,
    "session_revision_log": _check_session_revision_log,
    "window_wall_clock": _check_window_wall_clock,
}

JOBS_WITHOUT_TABLES = {
    "read_text_folder",
    "ride_file_ingest",
    "fare_folder_watch",
    "pairing_state_audit",
}
TABLE_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name not in JOBS_WITHOUT_TABLES
}
