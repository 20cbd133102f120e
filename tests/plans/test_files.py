"""Tests for the jobs that read and write text files. All lines, names and malformed records are synthetic."""

import os

from millrace.plans.feeds.files import (
    adult_filter,
    export_record_lines,
    fare_folder_watch,
    read_text_folder,
    ride_file_ingest,
)
from millrace.sources.text_files import write_lines
from millrace.streaming.job import Run
from tests.support.deliveries import simulate_lost_commit
from tests.support.events import table
from tests.support.results import assert_rows, to_sorted_tuples


def _make_ride_line(ride_id: int) -> str:
    return f"{ride_id},START,2024-02-28T00:00:00Z,-73.9,40.7,-73.8,40.8,1,2,3"


def _make_fare_line(ride_id: int) -> str:
    return f"{ride_id},2,3,2024-02-28T00:00:00Z,CARD,1.5,0.0,9.5"


def test_splits_lines_on_lf_cr_or_crlf_and_preserves_content(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(' "x", é \r\n\nsame\rsame'.encode())
    (tmp_path / "b.csv.tmp").write_bytes("tab\tand\u2028more\n".encode())
    expected = [' "x", é ', "", "same", "same", "tab\tand\u2028more"]
    assert_rows(read_text_folder(spark, str(tmp_path)), [(line,) for line in expected])


def test_ride_file_ingest_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    assert ride_file_ingest(spark, str(landing_dir), output=str(output_dir)).isEmpty()
    (landing_dir / "rides-1.csv").write_text(
        f"header\n{_make_ride_line(1)}\n{_make_ride_line(1)}\n"
    )
    (landing_dir / "rides-2.csv.tmp").write_text(_make_ride_line(2))
    (landing_dir / "fares-1.csv").write_text(_make_fare_line(3))
    for _ in range(2):
        loaded_df = ride_file_ingest(spark, str(landing_dir), output=str(output_dir))
    assert_rows(
        loaded_df.select("is_valid", "ride_id"), [(False, None), (True, 1), (True, 1)]
    )
    assert_rows(spark.read.parquet(str(output_dir / "quarantine")), [("header",)])


def test_watcher_loads_each_completed_fare_file_exactly_once_across_restarts(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def run_watcher():
        return fare_folder_watch(spark, str(landing_dir), Run(str(output_dir))).select(
            "ride_id"
        )

    assert_rows(run_watcher(), [])
    (landing_dir / "fares-1.csv").write_text(f"{_make_fare_line(1)}\ncut,off\n")
    (landing_dir / "fares-2.csv.tmp").write_text(_make_fare_line(2))
    (landing_dir / "rides-1.csv").write_text(_make_fare_line(3))
    assert_rows(run_watcher(), [(1,), (None,)])
    simulate_lost_commit(output_dir)
    (landing_dir / "fares-2.csv.tmp").rename(landing_dir / "fares-2.csv")
    assert_rows(run_watcher(), [(1,), (2,), (None,)])
    assert_rows(run_watcher(), [(1,), (2,), (None,)])
    assert_rows(
        spark.read.parquet(str(output_dir / "quarantine")).select("line"),
        [("cut,off",)],
    )


def test_watcher_loads_new_file_with_old_mtime_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    run_config = Run(str(tmp_path / "output"))
    landing_dir.mkdir()
    (landing_dir / "fares-1.csv").write_text(_make_fare_line(1))
    fare_folder_watch(spark, str(landing_dir), run_config)
    (landing_dir / "fares-2.csv").write_text(_make_fare_line(2))
    os.utime(landing_dir / "fares-2.csv", (1, 1))
    for _ in range(2):
        assert_rows(
            fare_folder_watch(spark, str(landing_dir), run_config).select("ride_id"),
            [(1,), (2,)],
        )


def test_export_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [("\ufeffa",), ("\ufeff",), ("b",), ("\ufeff\ufeffc",)]
    write_lines(table(spark, "line STRING", lines), str(tmp_path))
    assert_rows(read_text_folder(spark, str(tmp_path)), lines)


def test_export_writes_returned_lines_and_overwrites_previous_output(
    spark, sample_data, awkward_data, tmp_path
):
    export_record_lines(spark, str(sample_data), output=str(tmp_path))
    lines_df = export_record_lines(spark, str(awkward_data), output=str(tmp_path))
    for feed in ("ride", "fare"):
        assert_rows(
            spark.read.text(str(tmp_path / feed)),
            to_sorted_tuples(lines_df.filter(lines_df.feed == feed).select("line")),
        )


def test_adults_are_exported_as_utf8(spark, awkward_data, tmp_path):
    adults_df = adult_filter(spark, str(awkward_data), output=str(tmp_path))
    written_lines = [
        line
        for file in tmp_path.glob("adults/part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert "Zoë: age 18" in written_lines
    assert_rows(adults_df.select("line"), [(line,) for line in written_lines])
