import json
from dataclasses import asdict, replace

import pytest

from millrace.cli import main
from millrace.functions.geo import CITY_GRID
from millrace.plans.catalog import discover_jobs
from tests.support.awkward_tables import SECOND, write_input
from tests.support.results import assert_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("millrace.cli.build_session", lambda name, master: spark)
    return lambda job, *flags: main(
        [job, "--data", str(tmp_path), "--output", str(tmp_path / "out"), *flags]
    )


def test_every_job_has_help(capsys):
    for args in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == 0
    assert "--small-below" in capsys.readouterr().out


def test_streaming_job_accepts_paths_and_parameters(spark, run, tmp_path):
    transactions = [
        {"seq": n, "arrived_at": n * 90 * SECOND, "account_id": 7, "amount": 100.0 * n}
        for n in (0, 1)
    ]
    write_input(tmp_path, "card_transactions", transactions)
    run(
        "fraud_alerts",
        "--checkpoint",
        str(tmp_path / "progress"),
        "--large-above",
        "50",
        "--within",
        "2 minutes",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "alerts")).select("seq", "small_seq"),
        [(1, 0)],
    )
    assert (tmp_path / "progress" / "query" / "commits" / "0").exists()


def test_report_job_writes_and_shows_result(spark, run, tmp_path, capsys):
    write_input(
        tmp_path,
        "taxi_rides",
        [{"ride_id": 1, "is_start": True, "start_lon": -73.75, "start_lat": 40.6}],
    )
    coarse_grid = replace(CITY_GRID, cell_width=0.175, cell_height=0.25)
    run("cell_heatmap", "--grid", json.dumps(asdict(coarse_grid)), "--show", "1")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "result")).select("cell", "ride_cnt"),
        [(3, 1)],
    )
    assert "center_lon" in capsys.readouterr().out


def test_file_writing_job_receives_output_dir(spark, run, tmp_path):
    write_input(
        tmp_path,
        "persons",
        [{"full_name": "Ada", "age": 20}, {"full_name": "Bo", "age": 21}],
    )
    run("adult_filter", "--min-age", "21")
    assert_rows(spark.read.text(str(tmp_path / "out" / "adults")), [("Bo: age 21",)])
