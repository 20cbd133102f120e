"""Test harness for running a streaming job incrementally, a few rows at a time."""

import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from millrace.streaming.job import Run
from millrace.streaming.tables import AppendTable
from tests.support.awkward_tables import SECOND
from tests.support.deliveries import FEEDS, write_feed_file
from tests.support.events import select_in_seconds


class FeedHarness:
    """Writes rows (with times in seconds) to landing directories and runs or resumes a job on them."""

    def __init__(self, spark, base_dir):
        self.spark = spark.newSession()
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"
        self.seq = 0
        for table in FEEDS:
            write_feed_file(self.landing, table, [])

    def send(self, table: str, columns: str, *rows: tuple) -> None:
        records = []
        for row in rows:
            self.seq += 1
            record = {
                "seq": self.seq,
                "arrived_at": 0,
                **dict(zip(columns.split(), row, strict=True)),
            }
            time_cols = (
                name for name in record if name.endswith(("_at", "_time", "_from"))
            )
            records.append(record | {name: record[name] * SECOND for name in time_cols})
        write_feed_file(self.landing, table, records)

    def run(self, job, *, keep_open: bool = True, **parameters):
        return select_in_seconds(
            job(
                self.spark,
                str(self.landing),
                Run(str(self.output), keep_open=keep_open),
                **parameters,
            )
        )

    @contextmanager
    def running(self, job, **parameters) -> Iterator[Future]:
        """Run the job in a background thread and stop its queries on exit."""
        run_config = Run(str(self.output), interval="500 milliseconds")
        with ThreadPoolExecutor(1) as executor:
            try:
                yield executor.submit(
                    job, self.spark, str(self.landing), run_config, **parameters
                )
            finally:
                for query in self.spark.streams.active:
                    query.stop()

    def await_commit(self, batch_id: int, job: Future) -> None:
        deadline = time.monotonic() + 120
        while not (
            self.output / "checkpoint" / "query" / "commits" / str(batch_id)
        ).exists():
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.02)

    def side_table(self, name: str):
        return AppendTable(self.spark, str(self.output / name)).read()

    def state_rows(self, **options) -> int:
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(f"{self.output}/checkpoint/query")
            .count()
        )
