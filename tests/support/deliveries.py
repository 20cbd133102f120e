"""Helpers for delivering stored tables to a streaming job in chunks."""

import os
import shutil
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.tables import SCHEMAS, table_path
from tests.support.awkward_tables import arrow_schema

FEEDS = [name for name, schema in SCHEMAS.items() if schema.startswith("seq ")]


def write_feed_file(
    landing_dir: Path, table: str, rows: pa.Table | Iterable[dict]
) -> None:
    """Add a Parquet file to a feed's directory, with a later modification time than all existing files."""
    feed_dir = Path(table_path(str(landing_dir), table))
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    temp_path = feed_dir / f".{file_index:04}.parquet"
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), arrow_schema(table))
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (file_index + 1, file_index + 1))
    temp_path.rename(feed_dir / f"{file_index:04}.parquet")


def write_feed_chunks(
    source_dir: Path,
    landing_dir: Path,
    split_fractions: Sequence[float],
    chunk_index: int,
) -> None:
    """Deliver one piece of every feed, in arrival order. Each feed is cut at slightly different points."""
    for feed_index, table in enumerate(FEEDS):
        rows = pq.read_table(table_path(str(source_dir), table)).sort_by("seq")
        feed_splits = (
            split + 0.04 * (-1) ** (feed_index + i)
            for i, split in enumerate(split_fractions)
        )
        bounds = [0, *(int(rows.num_rows * split) for split in feed_splits), None]
        write_feed_file(
            landing_dir, table, rows[bounds[chunk_index] : bounds[chunk_index + 1]]
        )
    for table in SCHEMAS.keys() - FEEDS:
        shutil.copyfile(
            table_path(str(source_dir), table), table_path(str(landing_dir), table)
        )


def simulate_lost_commit(output_dir: Path) -> None:
    """Delete each query's last commit to simulate a crash after writing a micro-batch, so that the batch is rerun."""
    for commits_dir in output_dir.glob("checkpoint/**/query/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
